"""Reachability algorithms based on iterative joins over a directed ``source``/``target`` edge list.

Each iteration is written to shared storage, so executor loss costs at most one iteration. There is no depth limit.
"""

from collections.abc import Callable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import all_of
from hazeline.operators.ranking import with_ids_above
from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import (
    fanout_join,
    find_hot_keys,
    compute_key_stats,
    lookup_join,
)
from hazeline.sources.folders import create_scratch_dir

_STEPS_PER_CHECKPOINT = 3
_NUM_HASHES = 6
_CANDIDATES_PER_KNOWN_PATH = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest distance in ``hops`` from each ``source`` to every other ``target`` reachable from it.

    Uses path doubling: each iteration extends the longest known paths with other known paths. If that would produce
    far more candidates than there are known paths, the stride is reduced, down to a single edge. Each pair is written
    once, in the iteration that discovers it.
    """
    scratch_dir = create_scratch_dir(edges.sparkSession)

    def append_and_reload(new_paths: DataFrame) -> DataFrame:
        new_paths.write.parquet(scratch_dir, mode="append")
        return edges.sparkSession.read.schema(new_paths.schema).parquet(scratch_dir)

    paths = append_and_reload(_drop_self_loops(edges).withColumn("hops", F.lit(1)))
    max_hops = 1
    while True:
        frontier = paths.where(F.col("hops") == max_hops).select(
            "source", F.col("target").alias("via")
        )
        extensions = paths.withColumnRenamed("source", "via")
        stride, num_candidates = _choose_stride(frontier, extensions)
        if not num_candidates:
            return paths
        joined = fanout_join(
            frontier, extensions.where(F.col("hops") <= stride), "via", num_candidates
        )
        extended = joined.select("source", "target", F.col("hops") + max_hops).where(
            F.col("source") != F.col("target")
        )
        shortest = (
            extended.toDF(*paths.columns)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths = append_and_reload(
            shortest.join(paths, ["source", "target"], "left_anti")
        )
        max_hops += stride


def assign_vertex_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each vertex ``name`` to a positive ``vertex`` id, and return the mapping and the distinct relabelled edges.

    Ids are assigned in hash order so that they do not increase or decrease monotonically along a long path.
    """
    names = _vertices(edges).toDF("name").withColumn("_hash", F.xxhash64("name"))
    vertex_ids = checkpointed(
        with_ids_above(names, ["_hash", "name"], 0, "vertex").drop("_hash")
    )
    return vertex_ids, checkpointed(_relabel_edges(edges.distinct(), vertex_ids))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` id with its strongly connected ``component``.

    Propagates the minimum upstream and downstream id to each vertex. If the two match, that id identifies the
    vertex's component. An edge whose endpoints have different labels cannot be on a cycle and is dropped, and the
    process repeats on the remaining edges. No step holds more than a few rows per edge.
    """
    assignments = [_vertices(edges).withColumn("component", F.col("vertex"))]
    remaining_edges = checkpointed(edges.where(F.col("source") != F.col("target")))
    while not remaining_edges.isEmpty():
        colours = _compute_colours(remaining_edges)
        upstream = F.col("upstream")[0]
        downstream = F.col("downstream")[0]
        assignments.append(
            colours.where(upstream == downstream).select("vertex", upstream)
        )
        unresolved = colours.where(upstream != downstream).select(
            "vertex", F.concat("upstream", "downstream")
        )
        same_colour_edges = _join_vertex_values(remaining_edges, unresolved).where(
            F.col("at_source") == F.col("at_target")
        )
        remaining_edges = checkpointed(same_colour_edges.select("source", "target"))
    return checkpointed(
        reduce(DataFrame.union, assignments)
        .groupBy("vertex")
        .agg(F.min("component").alias("component"))
    )


def condense(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the condensation DAG: the distinct edges between different components."""
    return _drop_self_loops(_relabel_edges(edges, components))


def topological_depths(acyclic_edges: DataFrame) -> DataFrame:
    """Return the ``depth`` of each ``vertex`` in a DAG: the number of edges on the longest path to it."""
    edges = checkpointed(acyclic_edges)
    initial_values = _vertices(edges).withColumn("depth", F.lit(0))
    return _propagate(
        initial_values, edges, lambda depth: F.max(depth + F.col("edges_crossed"))
    )


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array("source", "target")).alias("vertex")
    ).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("source") != F.col("target")).distinct()


def _join_vertex_values(edges: DataFrame, vertex_values: DataFrame) -> DataFrame:
    """Add ``at_source`` and ``at_target`` from (vertex, value) rows, dropping edges with an unmatched endpoint."""
    with_source_value = lookup_join(
        edges, vertex_values.toDF("source", "at_source"), ["source"], spread_by="target"
    )
    return lookup_join(
        with_source_value,
        vertex_values.toDF("target", "at_target"),
        ["target"],
        spread_by="source",
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        _join_vertex_values(edges, labels)
        .select("at_source", "at_target")
        .toDF("source", "target")
    )


def _choose_stride(frontier: DataFrame, extensions: DataFrame) -> tuple[int, int]:
    """Return the maximum extension length allowed in the next join, and that join's output row count."""
    incoming = frontier.groupBy("via").agg(F.count("*").alias("arriving"))
    outgoing = extensions.groupBy("via", "hops").count().join(incoming, "via", "left")
    totals = F.sum("count").alias("paths"), F.sum(
        F.col("count") * F.zeroifnull("arriving")
    ).alias("candidates")
    stats_by_hops = sorted(outgoing.groupBy("hops").agg(*totals).collect())
    budget = _CANDIDATES_PER_KNOWN_PATH * sum(row.paths for row in stats_by_hops)
    strides = zip(
        (row.hops for row in stats_by_hops),
        accumulate(row.candidates for row in stats_by_hops),
    )
    return max(
        (
            (hops, num_rows)
            for hops, num_rows in strides
            if hops == 1 or num_rows <= budget
        ),
        default=(0, 0),
    )


def _compute_colours(edges: DataFrame) -> DataFrame:
    """Return ``upstream`` and ``downstream`` arrays per vertex: the minimum id, then the minimum of each id hash.

    The ids alone are sufficient, but each hash separates more vertices along a path, which saves iterations. Both
    directions are propagated together, with negated ids representing the reversed graph.
    """
    vertex = F.col("vertex")
    vertex_id = F.abs("vertex")
    bidirectional_edges = edges.union(edges.select(-F.col("target"), -F.col("source")))
    labels = {"number": vertex_id} | {
        f"hash{seed}": F.xxhash64(vertex_id, F.lit(seed)) for seed in range(_NUM_HASHES)
    }
    min_labels = _propagate(
        _vertices(bidirectional_edges).withColumns(labels), bidirectional_edges, F.min
    )
    direction_aggs = [
        F.array(*[F.min(F.when(condition, F.col(label))) for label in labels]).alias(
            direction
        )
        for direction, condition in {
            "upstream": vertex > 0,
            "downstream": vertex < 0,
        }.items()
    ]
    return checkpointed(
        min_labels.groupBy(vertex_id.alias("vertex")).agg(*direction_aggs)
    )


def _propagate(
    initial_values: DataFrame, edges: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Propagate each ``vertex``'s values along its edges, aggregating them with ``agg_fn``, until convergence."""
    value_cols = initial_values.columns[1:]
    relay_edges = _build_relay_edges(edges)
    state = initial_values.withColumns({"relay": F.lit(0), "changed": F.lit(True)})
    nodes = state.select("vertex", "relay").union(
        relay_edges.where(F.col("to_relay") > 0).select("to_vertex", "to_relay")
    )
    # Self-loops carry each node's values forward, so each step reads the state only once.
    relay_edges = checkpointed(
        relay_edges.union(nodes.select("vertex", "relay", "vertex", "relay", F.lit(0)))
    )
    is_self_loop = (F.col("edges_crossed") == 0) & (F.col("relay") == F.col("to_relay"))
    updated = [agg_fn(F.col(name)) for name in value_cols]
    changed = ~all_of(
        new.eqNullSafe(F.max(F.when(is_self_loop, F.col(old))))
        for new, old in zip(updated, value_cols)
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            # The previous step left the state partitioned by the join keys, so this join does not reshuffle it.
            messages = relay_edges.join(
                state.hint("shuffle_hash"), ["vertex", "relay"]
            ).where(is_self_loop | F.col("changed"))
            aggregated = messages.groupBy("to_vertex", "to_relay").agg(
                changed, *updated
            )
            state = aggregated.toDF("vertex", "relay", "changed", *value_cols)
        state = checkpointed(state)
        if state.where("changed").isEmpty():
            return state.where(F.col("relay") == 0).select("vertex", *value_cols)


def _build_relay_edges(edges: DataFrame) -> DataFrame:
    """Rewrite the edges to connect ``(vertex, relay)`` nodes, where relay 0 is the vertex itself.

    High-degree vertices are salted to mitigate skew: each sends its values to several relays, and each relay handles
    a subset of the outgoing edges in a separate task.
    """
    columns = "vertex", "relay", "to_vertex", "to_relay", "edges_crossed"
    no_relay = F.lit(0)
    key_stats = compute_key_stats(edges, ["source"])
    if not key_stats.skewed:
        return edges.select("source", no_relay, "target", no_relay, F.lit(1)).toDF(
            *columns
        )
    hot_vertices = find_hot_keys(edges, ["source"], key_stats.share)
    relay = F.coalesce(F.pmod(F.xxhash64("target"), "_salts") + 1, no_relay).cast("int")
    salted_edges = edges.join(hot_vertices, "source", "left").select(
        "source", relay, "target", no_relay, F.lit(1)
    )
    relays = hot_vertices.withColumn(
        "relay", F.explode(F.sequence(F.lit(1), F.col("_salts").cast("int")))
    )
    return salted_edges.union(
        relays.select("source", no_relay, "source", "relay", F.lit(0))
    ).toDF(*columns)
