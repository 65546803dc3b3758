"""Build training sequences from raw documents: language filtering, exact and near deduplication, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last keep
their input columns. The first stage drops null texts; null ids, languages and sources pass through every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.classify.language import (
    filter_by_language_score,
    train_language_model,
)
from hazeline.llm.common.documents import read_corpus
from hazeline.llm.common.staging import stored
from hazeline.llm.dedup.exact_copies import drop_exact_duplicates
from hazeline.llm.dedup.near_copies import drop_near_duplicates
from hazeline.llm.mixing.sources import MixConfig, mix_sources
from hazeline.llm.tokens.packing import pack_sequences
from hazeline.operators.skew import ensure_parallelism


def language_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one of the corpus languages accounts for at least half of the words."""
    return filter_by_language_score(
        ensure_parallelism(docs), train_language_model(docs)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, emitting each document at most twice. Sharding is left to the packing stage."""
    mixed = mix_sources(docs, MixConfig(shards=1), shard_column=None)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack them into sequences of 1024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("language_filter", language_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
