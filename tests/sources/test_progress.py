import pytest

from hazeline.sources.inputs import read_input
from hazeline.sources.progress import SEGMENT_BITS, unhandled
from hazeline.sources.store import Store
from tests.rows import write_input_file, collect_sorted, message

SEGMENT_SIZE = 1 << SEGMENT_BITS


def consume_unhandled_ids(
    store: Store, data_dir: str, new_ids: list[int], fails: bool = False
) -> list[int]:
    write_input_file(
        data_dir, "raw_messages", [message(message_id, 0) for message_id in new_ids]
    )
    with unhandled(
        read_input(store.spark, data_dir, "raw_messages"), "message_id", store, "job"
    ) as messages_df:
        if fails:
            raise RuntimeError("stopped on purpose")
        return [
            message_id for (message_id,) in collect_sorted(messages_df, "message_id")
        ]


def test_run_resumes_from_first_changed_segment(store, data_dir):
    assert consume_unhandled_ids(store, data_dir, [-5, 1, SEGMENT_SIZE]) == [
        -5,
        1,
        SEGMENT_SIZE,
    ]
    assert consume_unhandled_ids(store, data_dir, []) == []
    assert consume_unhandled_ids(store, data_dir, [3 * SEGMENT_SIZE]) == [
        3 * SEGMENT_SIZE
    ]
    assert consume_unhandled_ids(store, data_dir, [SEGMENT_SIZE + 1]) == [
        SEGMENT_SIZE,
        SEGMENT_SIZE + 1,
        3 * SEGMENT_SIZE,
    ]


def test_rows_are_reprocessed_after_failed_run(store, data_dir):
    consume_unhandled_ids(store, data_dir, [1])
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        consume_unhandled_ids(store, data_dir, [SEGMENT_SIZE], fails=True)
    assert consume_unhandled_ids(store, data_dir, []) == [SEGMENT_SIZE]
