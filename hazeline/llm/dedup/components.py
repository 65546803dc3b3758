"""Connected components: a distributed implementation, and an in-memory one for small graphs inside a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.common.staging import Stage
from hazeline.operators.skew import salted_join


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each ``vertex`` that has an edge to another vertex with the representative vertex of its ``component``.

    Each iteration contracts the graph by mapping every vertex to the minimum of itself and its neighbours, until no
    edges remain. Vertices are ordered by hash, so paths shrink quickly regardless of how they are numbered. The edge
    count never grows.
    """
    edges = stage(_normalize_edges(edges))
    mappings = []
    components = edges.select(
        F.col("a").alias("vertex"), F.col("b").alias("component")
    ).limit(0)
    while not edges.isEmpty():
        neighbours = edges.union(edges.select("b", "a")).groupBy("a")
        min_neighbours = neighbours.agg(
            F.min_by("b", F.xxhash64("b")).alias("b"), F.count("*").alias("count")
        )
        target = F.when(F.xxhash64("b") < F.xxhash64("a"), F.col("b")).otherwise(
            F.col("a")
        )
        mapping = stage(
            min_neighbours.select(
                F.col("a").alias("vertex"), target.alias("target"), "count"
            )
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            targets = mapping.withColumnRenamed("vertex", endpoint)
            joined = salted_join(
                edges,
                targets.drop("count"),
                [endpoint],
                spread_by=other_endpoint,
                counts=targets,
            )
            edges = joined.select(F.col("target").alias(endpoint), other_endpoint)
        edges = stage(_normalize_edges(edges))
        mappings.append(mapping.drop("count"))
    for mapping in reversed(mappings):
        resolved = salted_join(
            mapping,
            components.toDF("target", "component"),
            ["target"],
            "left",
            spread_by="vertex",
        )
        components = stage(
            resolved.select(
                "vertex", F.coalesce("component", "target").alias("component")
            )
        )
    return components


def local_connected_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its component, given edges from ``left`` to ``right``."""
    parents = np.arange(num_vertices)
    while (parents[left] != parents[right]).any():
        edge_roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()
