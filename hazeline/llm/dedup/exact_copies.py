"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard, so a million duplicates are shuffled as a single
entry. The filters are then merged per shard. Only texts whose fingerprint occurs more than once are shuffled and
compared byte by byte.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import run_offsets
from hazeline.llm.common.documents import (
    document_id,
    read_corpus,
    unwrap_rows,
    wrap_rows,
)
from hazeline.llm.common.joins import split_by_match, mark_survivors
from hazeline.llm.common.staging import staging
from hazeline.llm.dedup.quotient_filter import QuotientFilter
from hazeline.operators.skew import shuffle_partitions


def mark_exact_duplicates(
    docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the row with the largest id among identical texts.

    Null and empty texts are treated as identical. Null ids rank lowest. Exactly one row per group is ``kept``, even if
    rows or ids are duplicated. Collisions in the 64-bit ``fingerprint`` affect performance but not the result.
    """
    rows = _group_duplicates(docs, fingerprint)
    return unwrap_rows(
        rows, **{name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their original columns."""
    return unwrap_rows(_group_duplicates(docs, F.xxhash64).where("kept"))


def find_duplicate_fingerprints(rows: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``."""
    num_shards = shuffle_partitions(rows.sparkSession)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_fingerprints = pa.chunked_array(
            [batch["fingerprint"] for batch in batches], pa.int64()
        ).to_numpy()
        fingerprints, counts = np.unique(
            all_fingerprints.view(np.uint64), return_counts=True
        )
        shard_ids = (fingerprints % np.uint64(num_shards)).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        indices_by_shard = np.split(order, run_offsets(shard_ids[order]))[1:-1]
        filters = [
            QuotientFilter.of(fingerprints[indices], counts[indices]).to_bytes()
            for indices in indices_by_shard
        ]
        yield pa.record_batch(
            {"shard": np.unique(shard_ids), "filter": pa.array(filters, pa.binary())}
        )

    def merge_filters(filters: pa.Table) -> pa.Table:
        merged = QuotientFilter.merged(
            map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
        )
        fingerprints, counts = merged.entries()
        return pa.table(
            {"fingerprint": fingerprints.view(np.int64), "count": counts}
        ).filter(counts > 1)

    filters = rows.select("fingerprint").mapInArrow(
        build_filters, "shard bigint, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint bigint, count bigint"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the size of its exact-duplicate group and the id of the document to keep."""
    marked = mark_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(_text_as_binary("text"), 256).alias("text_sha256"),
    )


def _text_as_binary(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def _group_duplicates(
    docs: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    rows = wrap_rows(
        docs,
        doc_id=document_id(),
        fingerprint=fingerprint(_text_as_binary("text")).cast("bigint"),
    )
    with staging(docs.sparkSession) as stage:
        candidates, unique_rows = split_by_match(
            rows, stage(find_duplicate_fingerprints(rows)), "fingerprint"
        )
    verified = mark_survivors(
        candidates.withColumn("bytes", _text_as_binary("row.text")),
        "bytes",
        F.col("doc_id"),
    )
    singletons = unique_rows.select("row", "doc_id", F.lit(1), F.lit(True))
    return verified.select("row", "keep_id", "group_size", "kept").union(singletons)
