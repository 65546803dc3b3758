"""Check that the rows read for an in-order micro-batch do not increase when the history grows tenfold."""

import pytest

from hazeline.streaming import episodes, ordered
from tests.plans.test_serving import LAST_VALUE_PLUS_ONE_COEFS, model
from tests.rows import write_input_file, message, reading

PER_DAY, MINUTES_APART = 30, 48


def get_total_rows_read(spark) -> int:
    """Return the cumulative number of rows that tasks have read from files and caches."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return (
        jvm_context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_INPUT_RECORDS_READ()
        .getCount()
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (ordered.stream_block_metrics, "processed_readings", reading),
        (ordered.stream_forecast, "processed_readings", reading),
        (episodes.stream_anomaly_episodes, "raw_messages", message),
        (episodes.stream_silent_stations, "raw_messages", message),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, job, table, row):
    def measure_last_batch_rows_read(days: int) -> int:
        data_dir = str(tmp_path / f"data{days}")
        out_dir = str(tmp_path / f"out{days}")
        rows = [
            row(i, i * MINUTES_APART, pm25=99.0) for i in range(days * PER_DAY + 10)
        ]
        write_input_file(
            data_dir, "served_models", [model(1, 0, LAST_VALUE_PLUS_ONE_COEFS)]
        )
        for batch in (rows[:-1], rows[-1:]):
            write_input_file(data_dir, table, batch)
            rows_read_before = get_total_rows_read(spark)
            job(spark, data_dir, out_dir)
        return get_total_rows_read(spark) - rows_read_before

    assert (
        0
        < measure_last_batch_rows_read(days=60)
        <= 1.05 * measure_last_batch_rows_read(days=6)
    )
