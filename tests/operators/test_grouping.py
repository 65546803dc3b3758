"""Tests for the median, span merging, deduplication and ranking operators."""

import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from hazeline.operators.median import exact_median
from hazeline.operators.ranking import (
    deduplicate_keep_first,
    top_n_per_key,
    with_ids_above,
)
from hazeline.operators.spans import merge_spans, preaggregate_spans
from hazeline.sources.inputs import create_local_dataframe
from tests.comparing import get_physical_plan
from tests.rows import at, collect_sorted


def test_median_is_exact(spark, either_size):
    rng = Random(2)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 200)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_local_dataframe(spark, rows, "key int, value double"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_events_exactly_max_gap_apart_share_a_span(spark, either_size):
    minutes = [1400, 1430, 1460, 1460, 1490.001, 1500, 3000]
    gap = timedelta(minutes=30)
    aggregations = {"events": F.sum}
    events = create_local_dataframe(
        spark,
        [(1, at(minute), 1) for minute in minutes],
        "key int, t timestamp_ntz, events int",
    )
    spans = merge_spans(
        preaggregate_spans(events, ["key"], "t", gap, aggregations),
        ["key"],
        gap,
        aggregations,
    )
    expected = [
        (at(1400), at(1460), 4),
        (at(1490.001), at(1500), 2),
        (at(3000), at(3000), 1),
    ]
    assert collect_sorted(spans, "started_at", "ended_at", "events") == expected


def test_span_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        preaggregate_spans(spark.range(1), ["id"], "id", timedelta(0), {})


def test_deduplication_does_not_fill_nulls_from_later_duplicates(spark):
    df = create_local_dataframe(
        spark, [(1, 5, 2.0), (1, 4, None)], "key int, id int, value double"
    )
    assert collect_sorted(
        deduplicate_keep_first(df, ["key"], "id"), "key", "id", "value"
    ) == [(1, 4, None)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert collect_sorted(top_df, "id", "rank") == [(96, 2), (97, 2), (98, 1), (99, 1)]
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


def test_generated_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(500).toDF("key")
    ids = dict(with_ids_above(df, ["key"], 1000).collect())
    assert len(set(ids.values())) == 500
    assert min(ids.values()) > 1000
    assert dict(with_ids_above(df.repartition(7), ["key"], 1000).collect()) == ids
