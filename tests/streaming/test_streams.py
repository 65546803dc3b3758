"""Check that streaming matches batch output on edge-case data, regardless of micro-batch boundaries or failures."""

import os
from collections.abc import Callable
from pathlib import Path
from random import Random
from typing import NamedTuple

import pytest
from hazeline.sources.store import TableSpec
from hazeline.streaming import episodes
from tests.rows import at, write_input_file, collect_sorted, message, reading


class StreamTestCase(NamedTuple):
    job: Callable
    table: str
    last_output: TableSpec
    in_log_order: bool = False
    side_table: str | None = None


def test_late_reading_merges_episodes_but_duplicate_does_not(spark, data_dir, out_dir):
    def process_batch(*messages: dict) -> list[tuple]:
        write_input_file(data_dir, "raw_messages", messages)
        return collect_sorted(
            episodes.stream_anomaly_episodes(spark, data_dir, out_dir),
            "started_at",
            "readings",
        )

    separate_episodes = [(at(0), 1), (at(59), 1)]
    assert (
        process_batch(message(1, 0, pm25=99), message(2, 59, pm25=99), message(3, 29))
        == separate_episodes
    )
    assert process_batch(message(4, 29, pm25=99)) == separate_episodes
    assert process_batch(message(5, 30, pm25=99)) == [(at(0), 3)]
