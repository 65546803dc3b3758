import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline.sources.endpoints import SINK_SETTING
from hazeline.sources.inputs import create_local_dataframe
from hazeline.sources.shared_tables import backfill_missing_rows
from hazeline.sources.store import Store, TableSpec
from tests.comparing import get_physical_plan
from tests.rows import at, collect_sorted
from tests.settings import changed_settings

COLUMNS = "id bigint, seen_at timestamp_ntz, value double"
LOG_SPEC = TableSpec("log", COLUMNS, key=("id",), dated_by="seen_at")
MUTABLE_SPEC = TableSpec(
    "board", COLUMNS, key=("id",), stamp="written_at", mutable=True
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from an id-to-value mapping, with each id on a different date."""
    return lambda values: create_local_dataframe(
        spark,
        [(row_id, at(row_id * 1440), value) for row_id, value in values.items()],
        COLUMNS,
    )


def read_table_as_dict(table) -> dict:
    records = collect_sorted(table.read(), "id", "value")
    assert len(dict(records)) == len(records)
    return dict(records)


def test_missing_table_reads_as_empty_with_declared_schema(store, rows):
    assert store[LOG_SPEC].read().dtypes == rows({}).dtypes
    assert (
        read_table_as_dict(store[LOG_SPEC])
        == read_table_as_dict(store[MUTABLE_SPEC])
        == {}
    )


def test_insert_absent_does_not_overwrite_existing_rows(store, rows):
    store[LOG_SPEC].insert_absent(rows({1: 1.0, 2: None}))
    store[LOG_SPEC].insert_absent(rows({2: 9.0, 3: 3.0}))
    assert read_table_as_dict(store[LOG_SPEC]) == {1: 1.0, 2: None, 3: 3.0}


def test_labelled_append_is_idempotent_after_compaction(store, rows):
    store[LOG_SPEC].append(rows({1: 1.0}), "batch-0")
    store[LOG_SPEC].compact()
    store[LOG_SPEC].append(rows({1: 1.0}), "batch-0")
    assert read_table_as_dict(store[LOG_SPEC]) == {1: 1.0}


def test_upsert_replaces_only_matching_keys(store, rows):
    for values in ({1: 1.0, 2: 2.0}, {2: 5.0, 3: 3.0}, {2: None}):
        store[MUTABLE_SPEC].upsert(rows(values))
    assert read_table_as_dict(store[MUTABLE_SPEC]) == {1: 1.0, 2: None, 3: 3.0}


def test_upsert_changed_preserves_timestamp_of_unchanged_rows(store, rows):
    table = store[MUTABLE_SPEC]
    table.upsert_changed(rows({1: None, 2: 2.0}))
    table.upsert_changed(rows({1: None, 2: 5.0}))
    written_at = dict(collect_sorted(table.read(stamped=True), "id", "written_at"))
    assert written_at[1] < written_at[2]


def test_replace_deletes_stale_rows_until_reinserted(store, rows):
    table = store[MUTABLE_SPEC]
    table.upsert(rows({1: 1.0, 2: 2.0, 3: 3.0}))
    table.replace(stale=rows({2: 2.0, 3: 3.0}), fresh=rows({3: 4.0, 4: 4.0}))
    assert read_table_as_dict(table) == {1: 1.0, 3: 4.0, 4: 4.0}
    table.compact()
    table.upsert(rows({2: 7.0}))
    assert read_table_as_dict(table) == {1: 1.0, 2: 7.0, 3: 4.0, 4: 4.0}


def test_partially_failed_write_leaves_table_unchanged(store, rows):
    table = store[MUTABLE_SPEC]
    table.upsert(rows({1: 1.0, 2: 2.0}))
    failing_expr = F.when(F.col("id") == 1, 9.0).otherwise(
        F.raise_error("stopped on purpose")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(
            rows({1: 0.0, 2: 0.0}).repartition(2).withColumn("value", failing_expr),
            "second",
        )
    assert read_table_as_dict(table) == {1: 1.0, 2: 2.0}
    table.upsert(rows({1: 9.0}), "second")
    assert read_table_as_dict(table) == {1: 9.0, 2: 2.0}


def test_read_ignores_files_without_success_marker(store, rows):
    log_table = store[LOG_SPEC]
    no_marker_writer = rows({1: 1.0}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{log_table.path}/revision=1/label=none")
    log_table.insert_absent(rows({1: 2.0}))
    assert read_table_as_dict(log_table) == {1: 2.0}


def test_follow_processes_each_row_exactly_once(store, rows):
    source_table = store[LOG_SPEC]
    target_table = store[MUTABLE_SPEC]
    batches = []

    def process_batch(batch_df, label):
        batches.append(collect_sorted(batch_df, "id"))
        target_table.upsert(batch_df, label)

    source_table.append(rows({1: 1.0}))
    target_table.follow(source_table, process_batch)
    source_table.append(rows({2: 2.0}))
    source_table.compact()
    source_table.append(rows({3: 3.0}))
    target_table.follow(source_table, process_batch)
    target_table.follow(source_table, process_batch)
    assert batches == [[(1,)], [(2,), (3,)]]


def test_read_after_many_writes_scans_few_revisions(spark, store, rows):
    spec = replace(MUTABLE_SPEC, dated_by="seen_at")
    expected = {}
    batch_counts = []
    table = store[spec]
    for batch_id in range(100):
        if batch_id == 9:
            table.replace(stale=rows({0: expected.pop(0)}), fresh=rows({}))
        else:
            expected |= (change := {batch_id and batch_id % 7 + 1: float(batch_id)})
            table.upsert(rows(change), f"batch-{batch_id}")
    table.upsert(rows({2: -1.0}), "batch-1")
    reopened_table = Store(spark, store.folder)[spec]
    assert read_table_as_dict(table) == read_table_as_dict(reopened_table) == expected
    assert (
        len({Path(file).parents[2] for file in reopened_table.read().inputFiles()})
        == 10
    )
    store[LOG_SPEC].follow(
        reopened_table, lambda batch_df, _: batch_counts.append(batch_df.count())
    )
    assert batch_counts == [100]


def test_sink_receives_each_row_once_including_rows_written_before_it_was_configured(
    spark, store, rows, tmp_path
):
    store[LOG_SPEC].append(rows({1: 1.0}))
    with changed_settings(
        spark, {SINK_SETTING.format(table=LOG_SPEC.name): str(tmp_path / "sink")}
    ):
        for _ in range(2):
            store[LOG_SPEC].insert_absent(rows({1: 9.0, 2: 2.0}))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "sink")), "id", "value"
    ) == [(1, 1), (2, 2)]


def test_read_by_date_prunes_partitions(store, rows):
    store[LOG_SPEC].append(rows({1: 1.0, 2: 2.0}))
    single_day_df = store[LOG_SPEC].read([at(1440).date()])
    assert collect_sorted(single_day_df, "id") == [(1,)]
    assert (
        "2025-03-23"
        in get_physical_plan(single_day_df).partition("PartitionFilters")[2]
    )


def test_json_output_uses_iso_timestamps_and_omits_null_fields(store, rows):
    json_table = store[replace(LOG_SPEC, format="json")]
    json_table.append(rows({1: None}))
    (file,) = Path(json_table.path).rglob("*.json")
    assert json.loads(file.read_text()) == {
        "id": 1,
        "seen_at": "2025-03-23T00:00:00.000000",
    }


@pytest.mark.parametrize(("count", "files"), [(30, 1), (30_000, 3)])
def test_initial_backfill_shuffles_only_to_avoid_small_files(
    spark, store, count, files
):
    select_exprs = (
        "id",
        "timestamp_ntz'2025-03-22 12:00:00' AS seen_at",
        "1.5D AS value",
    )
    backfill_missing_rows(
        spark.range(count, numPartitions=3).selectExpr(*select_exprs), store[LOG_SPEC]
    )
    output_files = list(Path(store[LOG_SPEC].path).rglob("*.parquet"))
    assert len(output_files) == files
    assert (
        pq.read_metadata(output_files[0]).row_group(0).column(0).compression == "ZSTD"
    )
    assert read_table_as_dict(store[LOG_SPEC]) == dict.fromkeys(range(count), 1.5)
