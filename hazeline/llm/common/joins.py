"""Helpers to join results for a subset of documents back to the corpus without shuffling the remaining texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.common.documents import (
    WORD_PATTERN,
    sha256_digest,
    document_id,
    sanitized_text,
)
from hazeline.llm.common.staging import stored
from hazeline.operators.skew import salted_join

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may be in ``lookup`` and those whose key is not.

    The broadcast Bloom filter has no false negatives, but its false positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), F.lit(64))
    )
    bitmap = stored(
        lookup.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(bit_mask).alias("sieve_bits")
        )
    )
    probed = rows.withColumn("sieve_word", word_index).join(
        F.broadcast(bitmap), "sieve_word", "left"
    )
    might_match = F.zeroifnull("sieve_bits").bitwiseAND(bit_mask) != 0
    return probed.where(might_match).select(rows.columns), probed.where(
        ~might_match
    ).select(rows.columns)


def split_by_match(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into matched rows, with the ``lookup`` columns and a unique ``row_no``, and unmatched rows.

    ``lookup`` has one row per key with the ``count`` of rows that have that key; ``rows`` must have a ``doc_id``.
    Neither result keeps ``lookup`` in its lineage.
    """
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key)
    joined = salted_join(
        candidates, lookup, [key], "left", spread_by="doc_id", counts=lookup
    )
    joined = stored(joined.withColumn("row_no", F.monotonically_increasing_id()))
    is_matched = F.col("count").isNotNull()
    return joined.where(is_matched).drop("count"), unmatched.union(
        joined.where(~is_matched).select(rows.columns)
    )


def mark_survivors(rows: DataFrame, group_key: str, priority: Column) -> DataFrame:
    """Select one row to keep per group, and add ``keep_id``, ``group_size`` and ``kept``.

    The row with the highest ``priority`` is kept, with nulls ranked lowest. ``row_no`` breaks ties.
    """
    survivor = F.max(F.struct(priority.alias("preference"), "row_no", "doc_id")).alias(
        "keeper"
    )
    groups = stored(rows.groupBy(group_key).agg(survivor, F.count("*").alias("count")))
    joined = salted_join(rows, groups, [group_key], spread_by="row_no", counts=groups)
    result_columns = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": F.col("row_no") == F.col("keeper.row_no"),
    }
    return joined.withColumns(result_columns).withColumnRenamed("count", "group_size")


def with_text_hashes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, its SHA-256 ``digest`` and 64-bit hash (``owner``) for documents with any words."""
    texts = docs.select(
        document_id().alias("doc_id"), sanitized_text().alias("text")
    ).where(F.col("text").rlike(WORD_PATTERN))
    return texts.withColumn("digest", sha256_digest(F.col("text"))).withColumn(
        "owner", F.xxhash64("text")
    )


def build_text_index(texts: DataFrame) -> DataFrame:
    """Aggregate :func:`with_text_hashes` output to one row per text, with ``bytes``, ``first_id`` and row ``count``.

    ``has_copies`` is true if the text occurs under more than one id, counting null as an id.
    """
    has_mixed_null_ids = F.count("doc_id").between(1, F.count("*") - 1)
    has_copies = ~F.min("doc_id").eqNullSafe(F.max("doc_id")) | has_mixed_null_ids
    aggregates = (
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("count"),
        has_copies.alias("has_copies"),
    )
    return texts.groupBy("digest", "owner", F.octet_length("text").alias("bytes")).agg(
        *aggregates
    )


def fetch_texts(texts: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Join ``text`` onto a subset of :func:`build_text_index` rows. Texts are deduplicated before the shuffle."""
    candidates, _ = split_by_bloom_filter(texts, index_rows, "owner")
    return (
        candidates.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(index_rows, "digest")
    )
