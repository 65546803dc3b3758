"""Near-duplicate clustering: an exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Compute signatures for every distinct text, and discard those that no other text shares.
2. A true match shares at least ``quorum`` signatures, so each text can also discard its ``quorum - 1`` most frequent
   ones. Most texts then have none left, even if they contain boilerplate.
3. Group the texts that still share a signature, and verify these candidates exactly.
4. Cluster the matches into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.llm.common.arrays import to_list_array
from hazeline.llm.common.documents import (
    sha256_digest,
    document_id,
    map_texts,
    read_corpus,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from hazeline.llm.common.joins import (
    fetch_texts,
    with_text_hashes,
    split_by_match,
    build_text_index,
    mark_survivors,
)
from hazeline.llm.common.staging import Stage, staging
from hazeline.llm.dedup.components import connected_components
from hazeline.llm.dedup.jaccard_check import verify_candidate_groups
from hazeline.llm.dedup.partenum import (
    shingle_sets,
    compute_signatures,
    estimate_signatures_per_shingle,
)
from hazeline.llm.dedup.shared_keys import find_shared_keys
from hazeline.operators.skew import salted_join

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_SIZE = 1024

_BYTES_PER_WORD = 6


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``n_shingles`` and the near-duplicate cluster columns ``component_id``, ``component_size`` and ``kept``.

    Texts are split on ASCII whitespace and ASCII-lowercased. Two documents match if the Jaccard similarity of their
    shingle sets is at least ``similarity``; shingles are compared as 64-bit hashes. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text without words matches nothing. A cluster is identified by
    its smallest id (null only if all its ids are null), and exactly one row with that id is ``kept``. ``block_size``
    only limits the work per task.
    """
    rows = _cluster_near_duplicates(docs, shingle_words, similarity, block_size)

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(shingle_sets(texts, shingle_words)[1]))

    marked = unwrap_rows(
        rows,
        component_id=F.col("keep_id"),
        component_size=F.col("group_size"),
        kept=F.col("kept"),
    )
    return marked.withColumn(
        "n_shingles", map_texts(count_shingles, sanitized_text(), "bigint")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with their original columns."""
    return unwrap_rows(
        _cluster_near_duplicates(docs, shingle_words, similarity, BLOCK_SIZE).where(
            "kept"
        )
    )


def near_copy_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    marked = mark_near_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text"), shingle_words, similarity
    )
    return marked.select("doc_id", "n_shingles", "component_id", "component_size")


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, similarity: float, block_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need a word at least, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = with_text_hashes(docs)
    with staging(docs.sparkSession) as stage:
        text_index = stage(
            build_text_index(texts).withColumn(
                "vertex", F.monotonically_increasing_id()
            )
        )
        groups = stage(
            _find_candidate_groups(texts, text_index, shingle_words, threshold, stage)
        )
        sets = stage(
            _build_shingle_sets(
                fetch_texts(
                    texts, stage(text_index.join(groups, "owner", "left_semi"))
                ),
                shingle_words,
            )
        )
        members = stage(groups.join(sets, "owner").select("group", "vertex", "size"))
        components = connected_components(
            verify_candidate_groups(members, sets, threshold, block_size, stage), stage
        )

        duplicates = text_index.join(components, "vertex", "left").where(
            F.isnotnull("component") | (F.col("count") > 1)
        )
        clusters = stage(
            duplicates.select(
                "digest", "count", F.coalesce("component", "vertex").alias("component")
            )
        )
        rows = wrap_rows(
            docs, doc_id=document_id(), digest=sha256_digest(sanitized_text())
        )
        clustered, singletons = split_by_match(rows, clusters, "digest")
    clustered = mark_survivors(
        clustered, "component", F.struct(F.bitwise_not("doc_id"), "digest")
    )
    singletons = singletons.select("row", "doc_id", F.lit(1), F.lit(True))
    return clustered.select("row", "keep_id", "group_size", "kept").union(singletons)


def _find_candidate_groups(
    texts: DataFrame,
    text_index: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    stage: Stage,
) -> DataFrame:
    """Return (``owner``, ``group``) pairs such that any two similar texts share at least one group.

    Texts that share a signature must be in a common group, but any group will do. Each signature's ``leader`` is its
    smallest ``owner``, and its texts are assigned to that leader's own smallest leader. This puts each text of a
    duplicate cluster in about one group, rather than one per signature.
    """

    def compute_batch_signatures(batch: pa.Array) -> tuple[np.ndarray, ...]:
        return compute_signatures(*shingle_sets(batch, shingle_words), threshold)

    estimated_words = (text_index.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_WORD
    shared_signatures = find_shared_keys(
        texts,
        compute_batch_signatures,
        ["band", "quorum"],
        estimated_words * estimate_signatures_per_shingle(threshold),
        stage=stage,
    )
    buckets = stage(
        shared_signatures.groupBy("key").agg(
            F.count("*").alias("count"), F.min("owner").alias("leader")
        )
    )
    # Prefix filtering: all texts use the same signature order, so two matching texts both keep their rarest shared one.
    rank = F.dense_rank().over(
        Window.partitionBy("owner", "band").orderBy(F.desc("count"), "key")
    )
    ranked = salted_join(
        shared_signatures, buckets, ["key"], spread_by="owner", counts=buckets
    ).withColumn("rank", rank)
    owner_leaders = stage(
        ranked.where(F.col("rank") >= F.col("quorum"))
        .select("owner", "leader")
        .distinct()
    )
    min_leaders = stage(
        owner_leaders.groupBy("owner").agg(F.min("leader")).toDF("leader", "home")
    )
    resolved = salted_join(
        owner_leaders, min_leaders, ["leader"], "left", spread_by="owner"
    )
    return resolved.select(
        "owner", F.coalesce("home", "leader").alias("group")
    ).distinct()


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(batch, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    sets = texts.select(
        "owner",
        "vertex",
        map_texts(compute_shingles, F.col("text"), "array<bigint>").alias("shingles"),
    )
    return sets.withColumn("size", F.size("shingles").cast("bigint"))
