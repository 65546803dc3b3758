"""Range-partition hot keys into evenly sized slices of their sort order, so each slice can run in its own task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import KeySizeStats

SLICE, BORROWED = SLICE_COLUMNS = ("_slice", "_borrowed")

_SAMPLES_PER_SLICE = 100
_BOUNDARIES_PER_CUT = 3


class SliceOverlap(NamedTuple):
    """The number of preceding and following rows each row needs. If ``among`` is set, only matching rows count."""

    before: int = 0
    after: int = 0
    among: Column | None = None


NO_OVERLAP = SliceOverlap()


def neighbour(
    value: Column, offset: int, window: WindowSpec, condition: Column | None = None
) -> Column:
    """Return the lead of ``value`` by ``offset`` rows, or its lag if negative, counting only rows matching ``condition``."""
    if offset == 0:
        return value
    if condition is None:
        return F.lead(value, offset).over(window)
    # Avoid an alias so that Spark sees the same expression for every offset and each sorted row carries it only once.
    wrapped_value = F.when(condition, F.named_struct(F.lit("value"), value))
    return non_null_neighbour(wrapped_value, offset, window)["value"]


def non_null_neighbour(value: Column, offset: int, window: WindowSpec) -> Column:
    """Like :func:`neighbour`, but skip rows where ``value`` is null."""
    ignore_nulls = F.lit(True)
    return F.call_function(
        "lead", value, F.lit(offset), F.lit(None), ignore_nulls
    ).over(window)


def split_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    key_stats: KeySizeStats,
    overlap: SliceOverlap,
) -> tuple[DataFrame, DataFrame]:
    """Assign the rows of hot keys to a ``SLICE`` of about ``key_stats.share`` rows. Return all rows and the slice list.

    Slices overlap by at least ``overlap``: rows near a boundary are replicated across it and flagged ``BORROWED``.

    Boundaries come from a sample with a fixed number of rows per slice, and never affect results. The sample is a
    subset of the input, so an overlap that spans six sampled rows contains at least six input rows.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, key_stats.share)
    is_eligible = F.lit(True) if overlap.among is None else overlap.among
    with_sort_key_df = df.withColumn("_place", F.struct(*order))
    sample_df = with_sort_key_df.select(
        *keys, "_place", is_eligible.alias("counts")
    ).sample(fraction=samples_per_slice / key_stats.share, seed=0)
    # Checkpoint the boundaries so that a recomputed task assigns every row to the same slices.
    boundaries_df = checkpointed(
        _compute_boundaries(sample_df, keys, samples_per_slice, overlap)
    )
    expected_boundaries = _BOUNDARIES_PER_CUT * math.ceil(
        key_stats.largest / key_stats.share
    )
    assigned_df = _lookup_boundary_slices(
        with_sort_key_df.join(F.broadcast(boundaries_df), list(keys), "left"),
        expected_boundaries,
    )

    primary_slice = F.col("_own")
    target_slices = F.when(is_eligible, F.sequence("_first", "_last")).otherwise(
        F.array(primary_slice)
    )
    replicated_df = assigned_df.withColumn(
        SLICE,
        (
            F.explode_outer(target_slices)
            if overlap.before or overlap.after
            else primary_slice
        ),
    )
    return (
        replicated_df.withColumn(
            BORROWED, ~F.col(SLICE).eqNullSafe(primary_slice)
        ).select(*df.columns, *SLICE_COLUMNS),
        boundaries_df.select(
            *keys, F.explode(F.array_distinct("_slices.own")).alias(SLICE)
        ),
    )


def _compute_boundaries(
    sample_df: DataFrame,
    keys: Sequence[str],
    samples_per_slice: int,
    overlap: SliceOverlap,
) -> DataFrame:
    """For each split key, return the boundary sort keys (``_places``) and the ``_slices`` that apply from each one on."""
    row_number = F.col("number")
    window = Window.partitionBy(*keys).orderBy("_place")
    numbered_df = sample_df.withColumns(
        {
            "number": F.row_number().over(window),
            "samples": F.count("*").over(Window.partitionBy(*keys)),
        }
    )
    bounds = {
        "first": F.zeroifnull(
            neighbour(row_number, -overlap.after, window, F.col("counts"))
        ),
        "own": row_number,
        "last": F.coalesce(
            neighbour(row_number, overlap.before, window, F.col("counts")), "samples"
        ),
    }
    slice_ids = F.struct(
        *[
            (bound / samples_per_slice).cast("int").alias(name)
            for name, bound in bounds.items()
        ]
    )
    assigned_df = numbered_df.where(F.col("samples") >= samples_per_slice).withColumn(
        "slices", slice_ids
    )
    range_starts_df = assigned_df.groupBy(*keys, "slices").agg(
        F.min("_place").alias("place")
    )
    boundaries = F.sort_array(F.collect_list(F.struct("slices", "place")))
    return range_starts_df.groupBy(*keys).agg(
        boundaries["place"].alias("_places"), boundaries["slices"].alias("_slices")
    )


def _lookup_boundary_slices(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add the slices of the last boundary at or before each row, using a binary search that stays in codegen.

    Rows before the first boundary use that boundary. Boundaries beyond ``max_boundaries`` may be ignored, which makes
    the last slice larger.
    """
    index = F.col("_found")
    search_df = df.withColumn("_found", F.when(F.col("_places").isNotNull(), 0))
    for stride in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        can_advance = F.get("_places", index + stride) <= F.col("_place")
        search_df = search_df.withColumn(
            "_found", F.when(can_advance, index + stride).otherwise(index)
        )
    return search_df.select(
        "*", F.inline(F.array(F.get("_slices", index))).alias("_first", "_own", "_last")
    )
