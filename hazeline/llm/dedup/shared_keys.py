"""Find the keys that occur in more than one distinct text, the common step in all duplicate content searches.

A corpus yields about as many keys (signatures, seeds) as it has words, and nearly all occur once. Shuffling them as
rows would cost several times the corpus size, so they are shuffled as packets of arrays and only shared keys become
rows.

Hot keys do not cause skew. As soon as a task sees several owners of a key, it flags the key as shared. Only one
owner's entries carry that flag to the key's shard; the rest are routed to an arbitrary shard and emitted there.

Even the packets are larger than the corpus, so the keys are split by hash into rounds. Each round's packets are
released before the next round starts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from hazeline.llm.common.arrays import (
    strings_to_bytes,
    run_offsets,
    splitmix64,
    text_slices,
)
from hazeline.llm.common.staging import Stage, stored
from hazeline.operators.skew import ensure_parallelism, shuffle_partitions

# Maps texts to parallel arrays with one element per key: the text index, the key, and each payload column.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, ...]]

_MAX_TASKS = 100_000
_ROUNDS_PER_HOP = 2
# Packets store each array as bytes, which Spark copies in bulk rather than per value. Payload columns are int32.
_ENTRY_DTYPES = {"key": np.int64, "owner": np.int64, "shared": np.bool_}


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    payload_columns: Sequence[str],
    expected_keys: float,
    keys_per_shard: int = 1 << 20,
    fan_out: int = 1 << 10,
    stage: Stage = stored,
    rounds_per_hop: int = _ROUNDS_PER_HOP,
) -> DataFrame:
    """Return every occurrence of a key with two or more owners: ``key``, ``owner`` and the integer ``payload_columns``.

    ``texts`` must have a ``text`` column and its hash as ``owner``. Exact duplicates of a text do not count as sharing
    keys, but may produce duplicate result rows. To keep packets large, each task sends to at most ``fan_out`` shards;
    with more shards than that, packets are routed in multiple hops. Each hop rewrites the packets, so the number of
    rounds grows with the number of hops. The result has already been passed through ``stage``.
    """

    def plan_routing(num_rounds: int) -> tuple[int, int]:
        min_shards = min(shuffle_partitions(texts.sparkSession), fan_out)
        num_shards = max(
            math.ceil(expected_keys / num_rounds / keys_per_shard), min_shards
        )
        return num_shards, max(1, math.ceil(math.log(num_shards, fan_out)))

    num_rounds = rounds_per_hop * plan_routing(rounds_per_hop)[1]
    num_shards, num_hops = plan_routing(num_rounds)
    strides = [
        math.ceil(num_shards ** (1 / num_hops)) ** hop
        for hop in reversed(range(num_hops))
    ]
    column_types = {"key": "bigint", "owner": "bigint"} | dict.fromkeys(
        payload_columns, "int"
    )
    packet_schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in (*column_types, "shared"))]
    )

    def build_packets(
        round_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _distinct_slices(batches):
            extracted = extract_keys(chunk["text"])
            selected_indices = np.flatnonzero(
                splitmix64(extracted[1]) % np.uint64(num_rounds) == round_index
            )
            rows, keys, *payloads = (column[selected_indices] for column in extracted)
            arrays = [
                keys.view(np.int64),
                chunk["owner"].take(rows),
                *[payload.astype(np.int32) for payload in payloads],
            ]
            table = pa.table(
                [*arrays, np.zeros(len(keys), bool)], names=[*column_types, "shared"]
            )
            yield from _pack_entries(table, num_shards, strides[0]).to_batches()

    def make_router(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packets: _pack_entries(
            _unpack_entries(packets), num_shards, stride
        )

    def filter_shared_entries(packets: pa.Table) -> pa.Table:
        entries = _unpack_entries(packets)
        return entries.drop_columns("shared").filter(_compare_owners(entries)[1])

    def group_by_shard(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(min(num_shards, _MAX_TASKS), "shard").groupBy(
            "shard"
        )

    def run_round(round_index: int) -> DataFrame:
        # Sorting makes duplicate texts adjacent and ensures that a retried task emits the same packets.
        sorted_texts = ensure_parallelism(
            texts.select("owner", "text")
        ).sortWithinPartitions("owner")
        packets = sorted_texts.mapInArrow(
            partial(build_packets, round_index), packet_schema
        )
        for stride in strides[1:]:
            packets = group_by_shard(packets).applyInArrow(
                make_router(stride), packet_schema
            )
        return stage(
            group_by_shard(packets).applyInArrow(
                filter_shared_entries, ", ".join(map(" ".join, column_types.items()))
            )
        )

    return reduce(DataFrame.union, map(run_round, range(num_rounds)))


def _distinct_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduplicated = batch.take(run_offsets(batch["owner"].to_numpy())[:-1])
        yield from (
            deduplicated[row_slice] for row_slice in text_slices(deduplicated["text"])
        )


def _compare_owners(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether an entry has its key's lowest owner here, and whether the key is known to be shared."""
    codes, unique_keys = pd.factorize(entries["key"].to_numpy())
    owners = entries["owner"].to_numpy()
    min_owners = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    is_min_owner = owners == min_owners[codes]
    is_shared = np.zeros(len(unique_keys), bool)
    is_shared[codes[~is_min_owner | entries["shared"].to_numpy()]] = True
    return is_min_owner, is_shared[codes]


def _pack_entries(entries: pa.Table, num_shards: int, stride: int) -> pa.Table:
    """Route each entry to within ``stride`` shards of its target shard and return one packet per destination."""
    is_min_owner, is_shared = _compare_owners(entries)
    keys = entries["key"].to_numpy()
    salt = int(splitmix64(keys ^ entries["owner"].to_numpy()).sum()) >> 1
    destinations = (
        np.where(is_min_owner, keys, salt) % num_shards // stride * stride
        + salt % stride
    )
    # A stable sort keeps each text's entries adjacent, so the owner and payload columns compress well.
    order = np.argsort(
        (destinations // stride).astype(np.min_scalar_type(num_shards // stride)),
        kind="stable",
    )
    offsets = run_offsets(destinations[order])
    entries = (
        entries.drop_columns("shared")
        .append_column("shared", pa.array(is_shared))
        .take(order)
    )
    arrays = {
        name: _to_binary_array(entries[name].to_numpy(), offsets)
        for name in entries.column_names
    }
    return pa.table(
        {"shard": destinations[order[offsets[:-1]]].astype(np.int32), **arrays}
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (offsets * values.itemsize).astype(np.int32), values.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_entries(packets: pa.Table) -> pa.Table:
    buffers = {
        name: strings_to_bytes(packets[name].combine_chunks())[0]
        for name in packets.column_names
        if name != "shard"
    }
    return pa.table(
        {
            name: values.view(_ENTRY_DTYPES.get(name, np.int32))
            for name, values in buffers.items()
        }
    )
