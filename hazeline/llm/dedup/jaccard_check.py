"""Exact candidate verification: find which members of a group are connected by high Jaccard similarity.

Each task processes a bounded block of sets and returns a spanning forest of their matches rather than all matching
pairs. A group that spans several blocks is verified in three steps, which together miss no connection:

1. Compare the members within each block.
2. Compare the group's hub (its highest-degree member) against every block. This merges a large cluster of near
   duplicates in linear time.
3. Compare the members not yet connected to the hub against every block, skipping those with too many unique shingles
   to match any other member, such as pages that only share a long template.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import lengths_to_offsets, row_indices
from hazeline.llm.common.staging import Stage
from hazeline.llm.dedup.components import local_connected_components
from hazeline.operators.skew import salted_join

_SHINGLES_PER_MEMBER = 1024
_MAX_MATRIX_CELLS = 1 << 22


def verify_candidate_groups(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_size: int,
    stage: Stage,
) -> DataFrame:
    """Return edges that connect two vertices of a ``group`` if and only if a path of matches within it does.

    ``members`` has ``group``, ``vertex`` and ``size``; ``sets`` has ``vertex`` and ``shingles``. A block holds about
    ``block_size`` members, or fewer if their shingle sets are large.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        keys = "group", "lane", "block"
        with_shingles = tiles.select(*keys, "vertex", "root", "is_probe").join(
            sets.select("vertex", "shingles"), "vertex"
        )
        schema = "group bigint, root bigint, new_root bigint, links bigint"
        return stage(
            with_shingles.groupBy(*keys).applyInArrow(
                lambda tile: _merge_components(tile, threshold), schema
            )
        )

    members = stage(
        _split_groups(members, "block", block_size)
        .where(F.col("count") > 1)
        .drop("count")
    )
    block_edges = verify_tiles(
        members.withColumns(
            {"lane": F.lit(0), "root": F.col("vertex"), "is_probe": F.lit(True)}
        )
    )
    large_groups = members.where(F.col("blocks") > 1)
    if large_groups.isEmpty():
        return block_edges.select("root", "new_root")

    large_groups = large_groups.join(
        block_edges.toDF("group", "vertex", "root", "links"),
        ["group", "vertex"],
        "left",
    )
    large_groups = stage(
        _prune_by_overlap(large_groups, sets, threshold).withColumn(
            "root", F.coalesce("root", "vertex")
        )
    )
    hub = F.max(F.struct("links", "vertex", "root", "size", "blocks")).alias("hub")
    hub_edges = verify_tiles(
        _build_tiles(
            large_groups.groupBy("group").agg(hub).select("group", "hub.*"),
            large_groups,
            block_size,
            stage,
        )
    )
    unmatched = salted_join(
        large_groups,
        hub_edges.select("group", "root"),
        ["group", "root"],
        "left_anti",
        spread_by="vertex",
    )
    cross_block_edges = verify_tiles(
        _build_tiles(stage(unmatched), large_groups, block_size, stage)
    )
    return (
        block_edges.union(hub_edges).union(cross_block_edges).select("root", "new_root")
    )


def _split_groups(members: DataFrame, bucket_col: str, block_size: int) -> DataFrame:
    """Hash each group into bounded buckets, adding its ``count``, bucket count (``<bucket_col>s``) and bucket id."""
    load = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_MEMBER)))
    num_buckets = F.least(
        F.ceil(load / (block_size * _SHINGLES_PER_MEMBER)), F.count("*")
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("count"), num_buckets.alias(f"{bucket_col}s")
    )
    joined = salted_join(members, groups, ["group"], spread_by="vertex")
    return joined.withColumn(
        bucket_col, F.pmod(F.xxhash64("vertex"), F.col(f"{bucket_col}s"))
    )


def _build_tiles(
    probes: DataFrame, members: DataFrame, block_size: int, stage: Stage
) -> DataFrame:
    """Bucket each group's probes by ``lane``, and replicate rows to pair every lane with every ``block`` of members."""

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probes = stage(_split_groups(probes, "lane", block_size))
    members = salted_join(
        members,
        probes.select("group", "lanes").distinct(),
        ["group"],
        spread_by="vertex",
    )
    probe_rows = probes.withColumn("block", explode_range("blocks")).withColumn(
        "is_probe", F.lit(True)
    )
    member_rows = members.withColumn("lane", explode_range("lanes")).withColumn(
        "is_probe", F.lit(False)
    )
    return probe_rows.unionByName(member_rows, allowMissingColumns=True)


def _prune_by_overlap(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep only members that share enough shingles with the rest of their group to possibly reach ``threshold``."""
    with_shingles = members.join(sets.select("vertex", "shingles"), "vertex")
    exploded = with_shingles.select(
        "group", "vertex", F.explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("group", "shingle").agg(
        F.min("vertex").alias("vertex"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.where(F.col("holders") == 1)
        .groupBy("group", "vertex")
        .agg(F.count("*").alias("own"))
    )
    shared_count = F.col("size") - F.zeroifnull("own")
    can_match = (
        shared_count * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return (
        members.join(unique_counts, ["group", "vertex"], "left")
        .where(can_match)
        .drop("own")
    )


def _merge_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the probes with all sets, and map each ``root`` that has ``links`` to the smallest connected root."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), sizes, probes)
    numerator = threshold.numerator
    denominator = threshold.denominator
    left, right = np.nonzero(
        overlaps * (numerator + denominator)
        >= (sizes[probes, None] + sizes) * numerator
    )

    roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
    left = root_indices[probes[left]]
    right = root_indices[right]
    degrees = np.bincount(left, minlength=len(roots)) + np.bincount(
        right, minlength=len(roots)
    )
    merged = {
        "root": roots,
        "new_root": roots[local_connected_components(len(roots), left, right)],
        "links": degrees,
    }
    return pa.table(
        {"group": pa.repeat(tile["group"][0], len(roots)), **merged}
    ).filter(degrees > 0)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with each other set by multiplying column chunks of an incidence matrix."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = row_indices(lengths_to_offsets(sizes))[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    overlaps = np.zeros((len(probes), len(sizes)), np.int64)
    num_shared = int(is_shared.sum())
    chunk_width = max(1, min(num_shared, _MAX_MATRIX_CELLS // len(sizes)))
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((len(sizes), chunk_width), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (chunk[probes] @ chunk.T).astype(np.int64)
    return overlaps
