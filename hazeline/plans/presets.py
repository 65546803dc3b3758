"""Presets that run date-parameterized jobs with the dates of the spring 2025 measurement campaign."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans.catalog.assets import quality_snapshot
from hazeline.plans.monitoring.gates import backfill_gate
from hazeline.plans.summaries.daily import nightly_aqi
from hazeline.plans.training.retraining import backfill_retrain

CAMPAIGN_BACKFILL_RANGE = {"start": date(2025, 3, 22), "end": date(2025, 3, 30)}
CAMPAIGN_MID_DATE = date(2025, 3, 27)
CAMPAIGN_END_TIME = datetime(2025, 4, 3)


def campaign_backfill_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stations are eligible for a backfill from 22 to 30 March 2025."""
    return backfill_gate(spark, data_dir, **CAMPAIGN_BACKFILL_RANGE)


def campaign_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and log backfill training for 22 to 30 March 2025."""
    return backfill_retrain(spark, data_dir, out_dir, **CAMPAIGN_BACKFILL_RANGE)


def campaign_quality_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record a data quality snapshot of the stored tables as of the start of 3 April 2025."""
    return quality_snapshot(spark, data_dir, out_dir, CAMPAIGN_END_TIME)


def campaign_nightly_aqi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and store the daily metrics for 27 March 2025 only."""
    return nightly_aqi(spark, data_dir, out_dir, CAMPAIGN_MID_DATE)
