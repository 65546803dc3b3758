"""Supervised learning samples with a station's lagged readings as features and its next values as targets."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import all_of
from hazeline.functions.features import LOOKBACK, lag_columns, measure_array
from hazeline.functions.measures import is_complete
from hazeline.functions.numbers import all_finite
from hazeline.operators.reuse import checkpointed
from hazeline.operators.series import SUM, RunningAggregate, OrderedSeries, key_total
from hazeline.operators.slices import SliceOverlap
from hazeline.plans.ingest.observations import (
    pivot_history,
    parse_exports,
    read_csv_exports,
)
from hazeline.plans.ingest.readings import read_readings
from hazeline.plans.monitoring.gates import MIN_TRAINING_ROWS
from hazeline.schemas import MEASURES

TRAIN, TEST = "train", "test"
SAMPLES_PER_TEST_SAMPLE = 5
HORIZON = 6


class Target(NamedTuple):
    """A measure to predict ``step`` readings after the latest feature row. Step 1 is the sample's anchor row."""

    measure: str
    step: int

    @property
    def name(self) -> str:
        return f"{self.measure}_next{self.step}"


NEXT_STEP = (Target("pm25", 1), Target("pm10", 1))
PM25_HORIZON = tuple(Target("pm25", step) for step in range(1, HORIZON + 1))


def target_names(targets: Sequence[Target]) -> list[str]:
    return [target.name for target in targets]


def build_lagged_samples(
    series: OrderedSeries,
    is_anchor: Column,
    labels: Mapping[str, Column],
    min_rows: int = 0,
    min_samples: int = 1,
) -> DataFrame:
    """Build a sample with lag features for each anchor row whose lookback window has only finite measures.

    Lags are row-based, not time-based. ``split`` is ``test`` for the last 20% of a station's samples, rounded up,
    and ``train`` for the rest. Stations with fewer than ``min_rows`` rows or ``min_samples`` samples are dropped.
    """
    lags = range(1, series.reach.before + 1)
    has_measures = all_finite(MEASURES)
    measures = measure_array()
    has_features = all_of(series.shifted(has_measures, -lag) for lag in lags)
    usable_flag = F.col("_usable")
    sample_number = F.col("_sample")
    sample_count = F.col("_samples")
    counts = {
        "_sample": RunningAggregate(SUM, usable_flag),
        "_samples": key_total(usable_flag),
        "_rows": key_total(F.lit(1)),
    }
    lag_arrays = {f"_earlier{lag}": series.shifted(measures, -lag) for lag in lags}
    # Add the features in the second window so that neither window has to buffer wide rows.
    flagged = series.with_columns({"_usable": F.when(is_anchor & has_features, 1)})
    lagged = flagged.with_columns({**counts, **lag_arrays, **labels})
    valid_samples = lagged.rows.where(
        usable_flag.isNotNull()
        & (sample_count >= min_samples)
        & (F.col("_rows") >= min_rows)
    )
    split = F.when(
        (sample_count - sample_number) * SAMPLES_PER_TEST_SAMPLE < sample_count, TEST
    ).otherwise(TRAIN)
    id_columns = [name for name in series.rows.columns if name not in MEASURES]
    return valid_samples.withColumn("split", split).selectExpr(
        *id_columns, *lag_columns(list(lag_arrays)), *labels, "split"
    )


def build_samples(
    readings: DataFrame,
    order_by: Sequence[str],
    targets: Sequence[Target],
    lookback: int = LOOKBACK,
    min_rows: int = 0,
    min_samples: int = 1,
) -> DataFrame:
    """Build null-free samples for stations with at least ``min_rows`` rows and ``min_samples`` such samples.

    A station's latest row is never used as a target.
    """
    horizon = max(target.step for target in targets)
    series = OrderedSeries.of(
        readings, ["station_id"], order_by, SliceOverlap(before=lookback, after=horizon)
    )
    labels = {
        target.name: series.shifted(F.col(target.measure), target.step - 1)
        for target in targets
    }
    has_row_after_targets = series.shifted(F.col("station_id"), horizon).isNotNull()
    is_anchor = has_row_after_targets & all_of(
        label.isNotNull() for label in labels.values()
    )
    return build_lagged_samples(series, is_anchor, labels, min_rows, min_samples)


def build_reading_samples(readings: DataFrame, min_samples: int = 1) -> DataFrame:
    """Build next-step samples from complete readings, for stations with at least ``MIN_TRAINING_ROWS`` of them."""
    complete_readings = readings.where(is_complete())
    order_by = ["measured_at", "id"]
    return build_samples(
        complete_readings,
        order_by,
        NEXT_STEP,
        min_rows=MIN_TRAINING_ROWS,
        min_samples=min_samples,
    )


def build_history_samples(
    history: DataFrame, targets: Sequence[Target], min_samples: int = 1
) -> DataFrame:
    """Build samples from the CSV history.

    Incomplete rows stay in the series, so any sample that needs one of their missing values is dropped.
    """
    return build_samples(history, ["measured_at"], targets, min_samples=min_samples)


def training_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair each complete reading's pm25 and pm10 with the 36 measures of the six readings before it."""
    return build_reading_samples(read_readings(spark, data_dir, out_dir))


def horizon_samples(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Pair six consecutive pm25 values of the CSV history with the 36 measures of the six rows before them."""
    history = pivot_history(
        parse_exports(read_csv_exports(spark, data_dir, exports_dir))
    )
    return build_history_samples(checkpointed(history), PM25_HORIZON)
