"""K-means clustering of stations with similar conditions, which could share models and thresholds."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import sum_of
from hazeline.functions.numbers import all_finite, population_std
from hazeline.operators.reuse import checkpointed
from hazeline.plans.ingest.readings import read_readings, with_finite_measures
from hazeline.schemas import MEASURES

NUM_CLUSTERS = 4
SEED = 42


def build_station_features(readings: DataFrame) -> DataFrame:
    """Standardize the per-station means to z-scores, keeping only stations that have all six measures."""
    by_station = with_finite_measures(readings).groupBy("station_id")
    means = by_station.agg(
        F.count("*").alias("readings"),
        *[_mean(measure).alias(measure) for measure in MEASURES],
    )
    means = _scale_by_power_of_two(checkpointed(means.where(all_finite(MEASURES))))
    moments = means.agg(
        *[F.array(F.avg(measure), population_std(measure)) for measure in MEASURES]
    ).collect()[0]
    return means.withColumns(
        {
            name: (F.col(name) - mean) / std if std else F.lit(0.0)
            for name, (mean, std) in zip(MEASURES, moments)
        }
    )


def assign_clusters(points: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign points to non-empty k-means clusters and add each point's ``distance`` to its centroid."""
    num_clusters = points.select(*MEASURES).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return _with_centroid_distances(points.withColumn("cluster_no", F.lit(0)))
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        points
    )
    model = KMeans(
        k=num_clusters, seed=SEED, maxIter=100, predictionCol="cluster_no"
    ).fit(vectors)
    assignments = _with_centroid_distances(model.transform(vectors).drop("features"))
    non_empty_clusters = {
        cluster_no
        for (cluster_no,) in assignments.select("cluster_no").distinct().collect()
    }
    # K-means can leave clusters empty. Reseed each one with the point farthest from its own centroid.
    for cluster_no in set(range(num_clusters)) - non_empty_clusters:
        is_farthest = (
            F.col("station_id")
            == assignments.agg(F.max_by("station_id", "distance")).collect()[0][0]
        )
        reassigned = assignments.withColumn(
            "cluster_no", F.when(is_farthest, cluster_no).otherwise(F.col("cluster_no"))
        )
        assignments = checkpointed(_with_centroid_distances(reassigned))
    return assignments


def cluster_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the stations by their average conditions, into four clusters by default."""
    points = build_station_features(read_readings(spark, data_dir, out_dir))
    return assign_clusters(points, num_clusters).select(
        "station_id", "readings", "cluster_no", "distance"
    )


def _mean(measure: str) -> Column:
    """Return the mean, exact for constant values so that standardization does not amplify rounding error."""
    return F.when(F.min(measure) == F.max(measure), F.min(measure)).otherwise(
        F.avg(measure)
    )


def _scale_by_power_of_two(means: DataFrame) -> DataFrame:
    """Scale each measure by a power of two, which preserves precision and prevents overflow when squaring."""
    max_abs_values = means.agg(
        *[F.max(F.abs(measure)) for measure in MEASURES]
    ).collect()[0]
    scales = (2.0 ** (math.frexp(value or 1.0)[1] - 1) for value in max_abs_values)
    return means.withColumns(
        {measure: F.col(measure) / scale for measure, scale in zip(MEASURES, scales)}
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add each point's Euclidean distance to its centroid. The broadcast table has only one row per cluster."""
    centroid = F.struct(*[_mean(measure).alias(measure) for measure in MEASURES])
    centroids = F.broadcast(
        assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    )
    distance = F.sqrt(
        sum_of(
            (F.col(measure) - F.col(f"centre.{measure}")) ** 2 for measure in MEASURES
        )
    )
    return (
        assignments.join(centroids, "cluster_no")
        .withColumn("distance", distance)
        .drop("centre")
    )
