"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Documents are
hash-partitioned into shards, and each shard is tokenized and packed with best-fit decreasing. A shard of a few thousand
documents has enough short pieces to fill the gaps, and the output is independent of the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_in_row,
    row_sums,
    row_indices,
    run_offsets,
)
from hazeline.llm.common.documents import document_id, read_corpus, sanitized_text
from hazeline.llm.tokens.best_fit import best_fit_decreasing
from hazeline.llm.tokens.encoding import Encoder
from hazeline.llm.tokens.vocabularies import read_tokenizer_file

TOKENIZER_FILE = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ROW_BYTES = 64
_SEQUENCES_PER_BATCH = 512
_PIECE_FIELDS = ("doc_id", "doc_no", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = f"sequence_id bigint, ids binary, pieces array<struct<{': bigint, '.join(_PIECE_FIELDS)}: bigint>>"


@dataclass(frozen=True)
class PackingConfig:
    """Packing options. Sequences are padded to ``max_tokens`` with ``pad_id`` unless their length is a power of two."""

    tokenizer_file: str = TOKENIZER_FILE
    max_tokens: int = 1024
    end_id: int = 0
    pad_id: int = 0
    shard_bytes: int = 12 << 20
    seed: int = 0


def pack_sequences(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids`` (little-endian uint32) and ordered ``pieces``.

    A piece is a slice of ``length`` ids beginning at ``start`` in a document of ``doc_tokens`` tokens, written at
    ``offset`` in the sequence. ``end_id`` is appended to every document, so a null or empty text yields only that id.
    Duplicate rows are all packed; ``doc_no`` distinguishes them, as well as rows without an id. Other input columns
    are dropped.
    """
    encoder = Encoder(read_tokenizer_file(config.tokenizer_file))
    texts = docs.select(document_id().alias("doc_id"), sanitized_text().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / config.shard_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, key=lambda row: row["shard"]):
            next_doc_no = next_sequence_id = shard_id << 32
            for chunk in _chunk_rows(shard_rows, 2 * config.shard_bytes):
                for sequences in _build_sequence_batches(
                    chunk, encoder, config, next_doc_no, next_sequence_id
                ):
                    next_sequence_id += len(sequences)
                    yield sequences
                next_doc_no += len(chunk)

    shard_id = F.pmod(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(num_shards)
    ).cast("int")
    sharded = texts.withColumn("shard", shard_id).repartitionById(num_shards, "shard")
    return sharded.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_sequences` to one row per piece, replacing its ids with their CRC-32."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_start = (F.col("offset") * _TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    byte_length = (F.col("length") * _TOKEN_ID_DTYPE.itemsize).cast("int")
    checksum = F.crc32(F.col("ids").substr(byte_start, byte_length)).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = TOKENIZER_FILE,
    max_tokens: int = 1024,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each document piece."""
    return piece_checksums(
        pack_sequences(
            read_corpus(spark, data_dir), PackingConfig(tokenizer_file, max_tokens)
        )
    )


def _chunk_rows(rows: Iterable[dict], size_limit: int) -> Iterator[list[dict]]:
    """Split a shard into chunks to bound task memory. A shard is one chunk unless duplicate rows have skewed it."""
    chunk, size = [], 0
    for row in rows:
        if size >= size_limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += len(row["text"]) + _ROW_BYTES
    yield chunk


def _build_sequence_batches(
    chunk: list[dict],
    encoder: Encoder,
    config: PackingConfig,
    first_doc_no: int,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    ids, doc_offsets = encoder(pa.array([row["text"] for row in chunk], pa.string()))
    ids = np.insert(ids, doc_offsets[1:], config.end_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    doc_tokens = np.diff(doc_offsets)
    capacity = config.max_tokens

    doc_piece_offsets = lengths_to_offsets((doc_tokens + capacity - 1) // capacity)
    doc_indices = row_indices(doc_piece_offsets)
    starts = positions_in_row(doc_piece_offsets) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    windows, offsets = best_fit_decreasing(lengths, capacity)

    packed_ids = np.full((windows.max() + 1, capacity), config.pad_id, _TOKEN_ID_DTYPE)
    for window, offset, start, length in zip(
        windows, offsets, doc_offsets[doc_indices] + starts, lengths
    ):
        packed_ids[window, offset : offset + length] = ids[start : start + length]

    order = np.lexsort((offsets, windows))
    window_piece_offsets = run_offsets(windows[order])
    doc_ids = pa.array([row["doc_id"] for row in chunk], pa.int64()).take(doc_indices)
    fields = (
        doc_ids,
        first_doc_no + doc_indices,
        doc_tokens[doc_indices],
        starts,
        lengths,
        offsets,
    )
    pieces = to_list_array(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS).take(order),
        window_piece_offsets,
    )
    used_lengths = row_sums(lengths[order], window_piece_offsets)
    padded_lengths = np.where(used_lengths & (used_lengths - 1), capacity, used_lengths)
    for start in range(0, len(packed_ids), _SEQUENCES_PER_BATCH):
        seq_indices = np.arange(
            start, min(start + _SEQUENCES_PER_BATCH, len(packed_ids))
        )
        serialized_ids = pa.array(
            [packed_ids[i, : padded_lengths[i]].tobytes() for i in seq_indices],
            pa.binary(),
        )
        columns = {
            "sequence_id": first_sequence_id + seq_indices,
            "ids": serialized_ids,
            "pieces": pieces.take(seq_indices),
        }
        yield pa.record_batch(columns)
