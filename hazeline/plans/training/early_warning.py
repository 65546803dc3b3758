"""Anomaly prediction for a station's next reading. The forecast models cannot do this: they only see clean data."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.features import FEATURES, LOOKBACK
from hazeline.functions.measures import ANOMALOUS, INCOMPLETE, ROUTING_LIMITS
from hazeline.operators.reuse import checkpointed
from hazeline.operators.series import OrderedSeries
from hazeline.operators.slices import SliceOverlap
from hazeline.plans.ingest.messages import read_decoded, routed_readings
from hazeline.plans.training.samples import TEST, TRAIN, build_lagged_samples
from hazeline.schemas import READING_KEY

# Only ratios near the limit are informative. Clamping also reduces the effect of error codes and smoke peaks.
_LOWEST_CLOSENESS, _HIGHEST_CLOSENESS = 0.5, 1.5
_REG_PARAM = 1e-3


def build_breach_samples(readings: DataFrame) -> DataFrame:
    """Label and chronologically split the clean and anomalous readings that follow six complete readings."""
    series = OrderedSeries.of(
        readings, ["station_id"], ["measured_at"], SliceOverlap(before=LOOKBACK)
    )
    samples = build_lagged_samples(
        series, F.col("route") != INCOMPLETE, {"anomalous": F.col("route") == ANOMALOUS}
    )
    return samples.select(*READING_KEY, *FEATURES, "anomalous", "split")


def predict_breach_probabilities(samples: DataFrame) -> DataFrame:
    """Fit a logistic regression on each lagged reading's maximum measure-to-limit ratio and score the test split."""
    ratio_features = {
        f"closeness{lag}": _max_limit_ratio(lag) for lag in range(1, LOOKBACK + 1)
    }
    featurized = samples.withColumns(
        {"label": F.col("anomalous").cast("double"), **ratio_features}
    )
    samples = checkpointed(featurized.drop(*FEATURES))
    train_df, test_df = (
        samples.where(F.col("split") == split) for split in (TRAIN, TEST)
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return test_df.select(
            *READING_KEY, "anomalous", F.lit(positive_rate).alias("probability")
        )
    stages = [
        VectorAssembler(inputCols=list(ratio_features), outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM),
    ]
    scored = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return scored.select(
        *READING_KEY,
        "anomalous",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a limit-breach classifier on the message log and score the most recent 20% of samples."""
    return predict_breach_probabilities(
        build_breach_samples(
            checkpointed(routed_readings(read_decoded(spark, data_dir)))
        )
    )


def _max_limit_ratio(lag: int) -> Column:
    """Return the maximum measure-to-limit ratio at the given lag, clamped to the informative range."""
    ratios = ", ".join(
        f"{measure}_lag{lag} / {limit}" for measure, limit in ROUTING_LIMITS.items()
    )
    return F.expr(
        f"least(greatest({ratios}, {_LOWEST_CLOSENESS}), {_HIGHEST_CLOSENESS})"
    )
