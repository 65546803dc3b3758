"""Ordered per-key window calculations that stay parallel on skewed data.

A window partitioned by station sorts all of a station's rows in one task. :class:`OrderedSeries` splits hot keys into
slices and evaluates its windows per slice. Lags and leads read from the overlap between slices. Running aggregates
are corrected with the totals of the key's other slices, which costs an extra pass over the hot keys. Results are
exact, and chained calculations share one shuffle. Without hot keys, the plan is a plain window.

Only slice boundaries and corrections are broadcast. They have a few rows per slice, and ``skew.MAX_SPLITS`` bounds
the number of slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.columns import any_of
from hazeline.operators.reuse import checkpointed
from hazeline.operators.skew import (
    compute_key_stats,
    target_rows_per_split,
    sort_partition_count,
)
from hazeline.operators.slices import (
    BORROWED,
    NO_OVERLAP,
    SLICE,
    SLICE_COLUMNS,
    SliceOverlap,
    split_into_slices,
    neighbour,
    non_null_neighbour,
)


class Reducer(NamedTuple):
    """A null-skipping aggregate and a function that combines two of its partial results, the nearer one first."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Reducer(F.sum, lambda near, far: F.coalesce(near + far, near, far))
MIN = Reducer(F.min, F.least)
MAX = Reducer(F.max, F.greatest)
LAST_NON_NULL = Reducer(lambda value: F.last(value, ignorenulls=True), F.coalesce)


class RunningAggregate(NamedTuple):
    """An aggregate from a key's first row (last if ``backward``) up to ``offset`` rows from the current row."""

    fold: Reducer
    value: Column
    backward: bool = False
    offset: int = 0


def key_total(value: Column) -> RunningAggregate:
    """Return an aggregate that sums ``value`` over all rows of the key."""
    return RunningAggregate(SUM, value, offset=Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned by ``keys`` and sorted ascending by the non-null ``order`` columns. Create with :meth:`of`."""

    frame: DataFrame
    keys: list[str]
    order: list[str]
    reach: SliceOverlap
    slices: DataFrame | None
    partitions: int | None = None
    is_sorted: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        overlap: SliceOverlap = NO_OVERLAP,
        scaled: bool = False,
    ) -> Self:
        """Count rows per key and split hot keys into slices. This scans ``df``, so materialise expensive input first.

        With ``scaled``, partitions and slices grow in number rather than in size as the row count increases.
        """
        key_stats = compute_key_stats(df, keys)
        partitions = (
            sort_partition_count(df.sparkSession, key_stats.total) if scaled else None
        )
        if partitions:
            key_stats = key_stats._replace(
                share=target_rows_per_split(
                    df.sparkSession, key_stats.total, partitions
                )
            )
        series_df, slices_df = (
            split_into_slices(df, keys, order, key_stats, overlap)
            if key_stats.skewed
            else (df, None)
        )
        return cls(series_df, list(keys), list(order), overlap, slices_df, partitions)

    @property
    def sliced(self) -> bool:
        return self.slices is not None

    @property
    def rows(self) -> DataFrame:
        return (
            self.frame.where(self._is_own()).drop(*SLICE_COLUMNS)
            if self.sliced
            else self.frame
        )

    def where(self, condition: Column) -> Self:
        """Filter rows. Later calculations only see the remaining rows, so this also discards the slice overlap."""
        return replace(
            self, frame=self.frame.where(self._is_own() & condition), reach=NO_OVERLAP
        )

    def drop(self, *names: str) -> Self:
        return replace(self, frame=self.frame.drop(*names))

    def with_columns(
        self, columns: Mapping[str, Column | RunningAggregate], sort_first: bool = False
    ) -> Self:
        """Add columns. Columns added in the same call share their window and cross-slice correction.

        Spark evaluates a window's inputs before the shuffle and sort. ``sort_first`` keeps wide inputs out of both.
        """
        series = self._sorted() if sort_first or self.partitions else self
        aggs = {
            name: column
            for name, column in columns.items()
            if isinstance(column, RunningAggregate)
        }
        window_cols = {name: series._within_slice(agg) for name, agg in aggs.items()}
        df = series.frame.withColumns({**columns, **window_cols})
        if self.sliced and aggs:
            joined_df = df.join(
                F.broadcast(checkpointed(self._corrections(aggs))),
                [*self.keys, SLICE],
                "left",
            )
            corrected_cols = {
                name: _combine_across_slices(name, agg) for name, agg in aggs.items()
            }
            df = joined_df.withColumns(corrected_cols).select(df.columns)
        return replace(series, frame=df)

    def shifted(self, value: Column, offset: int) -> Column:
        """Return the lead of ``value`` by ``offset`` rows, or its lag if negative. ``value`` must depend on one row only."""
        if not -self.reach.before <= offset <= self.reach.after:
            raise ValueError(
                f"A distance of {offset} rows is out of this series' reach."
            )
        return neighbour(value, offset, self._within(), self.reach.among)

    def running(
        self,
        reducer: Reducer,
        values: Mapping[str, Column],
        backward: bool = False,
        inclusive: bool = True,
    ) -> Self:
        """Add a running aggregate of each value per key, accumulating from the last row if ``backward``."""
        offset = 0 if inclusive else -1
        return self.with_columns(
            {
                name: RunningAggregate(reducer, value, backward, offset)
                for name, value in values.items()
            }
        )

    def numbered(
        self,
        position_col: str,
        length_col: str | None = None,
        weight: Column | None = None,
    ) -> Self:
        """Add a 1-based row number and, optionally, the key's row count. Each row counts ``weight`` times if given."""
        weight = F.lit(1) if weight is None else weight
        return self.with_columns(
            {position_col: RunningAggregate(SUM, weight)}
            | ({length_col: key_total(weight)} if length_col else {})
        )

    def neighbours(
        self, value: Column, names: Sequence[str], ahead: bool = False
    ) -> Self:
        """Add successive lags of ``value``, or leads if ``ahead``: one column per name, nearest row first.

        Unlike :meth:`shifted`, this needs no slice overlap and accepts any expression, but each column costs a
        cross-slice correction.
        """
        series = self
        for name in names:
            series = series.running(
                LAST_NON_NULL,
                {name: F.struct(value.alias("value"))},
                backward=ahead,
                inclusive=False,
            )
            series = series.with_columns({name: F.col(name)["value"]})
            value = F.col(name)
        return series

    def nearest_at_other_time(
        self, name: str, value: Column, ahead: bool = False
    ) -> Self:
        """Add the nearest non-null ``value`` at a strictly earlier time, or a strictly later one if ``ahead``.

        The time is the first order column. This is equivalent to an as-of self-join.
        """
        time = F.col(self.order[0])
        timestamped_value = F.when(
            value.isNotNull(), F.struct(time.alias("time"), value.alias("value"))
        )
        # Rows with the same timestamp all inherit the value adjacent to the first of them (the last if ahead).
        at_other_time = F.when(
            F.col("_adjacent.time") != time, F.col("_adjacent.value")
        )
        with_adjacent = self.with_columns(
            {
                "_adjacent": RunningAggregate(
                    LAST_NON_NULL, timestamped_value, ahead, offset=-1
                )
            },
            sort_first=True,
        )
        return with_adjacent.running(
            LAST_NON_NULL, {name: at_other_time}, backward=ahead
        ).drop("_adjacent")

    def runs(self, name: str, columns: Sequence[str]) -> Self:
        """Number each run of consecutive rows with equal values in ``columns``, using null-safe equality."""
        values = F.struct(*columns)
        is_run_start = ~values.eqNullSafe(F.col("_previous"))
        return (
            self.neighbours(values, ["_previous"])
            .running(SUM, {name: is_run_start.cast("int")})
            .drop("_previous")
        )

    def _is_own(self) -> Column:
        return ~F.col(BORROWED) if self.sliced else F.lit(True)

    def _counted(self, agg: RunningAggregate) -> Column:
        return F.when(self._is_own(), agg.value)

    def _partition(self) -> list[str]:
        return [*self.keys, SLICE] if self.sliced else self.keys

    def _sorted(self) -> Self:
        if self.is_sorted:
            return self
        partition_cols = self._partition()
        repartitioned_df = (
            self.frame.repartition(self.partitions, *partition_cols)
            if self.partitions
            else self.frame.repartition(*partition_cols)
        )
        return replace(
            self,
            frame=repartitioned_df.sortWithinPartitions(*partition_cols, *self.order),
            is_sorted=True,
        )

    def _within(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(
            *_sort_columns(self.order, backward)
        )

    def _within_slice(self, agg: RunningAggregate) -> Column:
        value = self._counted(agg)
        if (
            self.is_sorted
            and agg.fold is LAST_NON_NULL
            and agg.backward
            and agg.offset in (0, -1)
        ):
            # Use a lead over the ascending order to avoid a second, descending sort.
            next_value = non_null_neighbour(value, 1, self._within())
            return next_value if agg.offset else F.coalesce(value, next_value)
        window = self._within(agg.backward).rowsBetween(
            Window.unboundedPreceding, agg.offset
        )
        return agg.fold.aggregate(value).over(window)

    def _slice_total(self, agg: RunningAggregate) -> Column:
        value = self._counted(agg)
        if agg.fold is not LAST_NON_NULL:
            return agg.fold.aggregate(value)
        return (F.min_by if agg.backward else F.max_by)(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )

    def _corrections(self, aggs: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice, compute each aggregate over the preceding slices, or over all slices for a key total."""

        def build_correction(name: str, agg: RunningAggregate) -> Column:
            key_window = Window.partitionBy(*self.keys).orderBy(
                *_sort_columns([SLICE], agg.backward)
            )
            window = key_window.rowsBetween(
                Window.unboundedPreceding, agg.offset if agg.offset > 0 else -1
            )
            return (
                agg.fold.aggregate(F.col(name)).over(window).alias(f"_outside_{name}")
            )

        # Only hot keys have a slice. Windows are partitioned by it, so this filter is pushed below the shuffle.
        hot_rows_df = self.frame.where(F.col(SLICE).isNotNull())
        non_null_df = hot_rows_df.where(
            any_of(agg.value.isNotNull() for agg in aggs.values())
        )
        # A slice with only null values still needs a correction row.
        by_slice = non_null_df.unionByName(
            self.slices, allowMissingColumns=True
        ).groupBy(*self.keys, SLICE)
        totals_df = by_slice.agg(
            *[self._slice_total(agg).alias(name) for name, agg in aggs.items()]
        )
        return totals_df.select(
            *self.keys,
            SLICE,
            *[build_correction(name, agg) for name, agg in aggs.items()],
        )


def _combine_across_slices(name: str, agg: RunningAggregate) -> Column:
    slice_value = F.col(name)
    correction = F.col(f"_outside_{name}")
    return (
        F.coalesce(correction, slice_value)
        if agg.offset > 0
        else agg.fold.combine(slice_value, correction)
    )


def _sort_columns(order: Sequence[str], backward: bool) -> list[Column]:
    return [F.desc(name) if backward else F.asc(name) for name in order]
