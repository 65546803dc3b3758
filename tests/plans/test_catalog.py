import math

from hazeline.plans.catalog.assets import (
    ASSETS,
    CATALOG_ASSETS,
    CATALOG_COLUMNS,
    CATALOG_QUALITY,
    quality_snapshot,
    register_catalog_columns,
)
from hazeline.plans.catalog.lineage import load_lineage
from hazeline.plans.catalog.outputs import catalog_outputs, catalog_store
from tests.comparing import assert_same_rows
from tests.rows import at, collect_sorted, stored_rows


def is_missing(value: object) -> bool:
    return value is None or (isinstance(value, float) and not math.isfinite(value))


def test_column_metadata_is_registered_idempotently(spark, odd_dir, out_dir, store):
    units = {
        row["parameter"]: row["units"] for row in stored_rows(odd_dir, "thresholds")
    }
    expected = []
    for asset in ASSETS:
        rows = stored_rows(odd_dir, asset)
        for position, (name, dtype) in enumerate(
            spark.read.parquet(f"{odd_dir}/{asset}.parquet").dtypes, 1
        ):
            expected.append(
                (
                    asset,
                    name,
                    position,
                    dtype,
                    units.get(name),
                    sum(is_missing(row[name]) for row in rows),
                )
            )
    for _ in range(2):
        metadata_df = register_catalog_columns(spark, odd_dir, out_dir)
    assert collect_sorted(metadata_df, *metadata_df.columns[:-1]) == sorted(expected)
    assert_same_rows(store[CATALOG_COLUMNS].read().drop("nullable"), metadata_df)
    assert store[CATALOG_ASSETS].read().count() == len(ASSETS)


def test_quality_snapshots_are_appended_without_duplicates(
    spark, small_dir, out_dir, store
):
    row_counts = [
        quality_snapshot(spark, small_dir, out_dir, at(minutes)).count()
        for minutes in (0, 5, 5)
    ]
    assert row_counts[0] == row_counts[1] == row_counts[2] > 0
    assert store[CATALOG_QUALITY].read().count() == 2 * row_counts[0]
