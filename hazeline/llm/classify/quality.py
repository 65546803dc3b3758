"""A k-nearest-neighbours (k-NN) document quality classifier over latent semantic embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.classify.latent import LatentSpace, fit_latent_space
from hazeline.llm.common.arrays import to_list_array
from hazeline.llm.common.documents import (
    in_fold,
    map_texts,
    read_corpus,
    sanitized_text,
)
from hazeline.operators.skew import ensure_parallelism

MAX_EXAMPLES, NEIGHBOURS = 10_000, 15

_MAX_BLOCK_CELLS = 1 << 20
_TIE_TOLERANCE = 1e-12
_MIN_DISTANCE = 0.01


@dataclass(frozen=True)
class QualityModel:
    space: LatentSpace
    examples: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the latent space on all of ``docs`` and embed a sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Rows with a null in either are ignored, and labels are
    averaged per id. If several texts share an id, the one with the lowest hash is used.
    """
    space = fit_latent_space(docs)
    dimensions = space.projection.shape[1]

    def embed(texts: pa.Array) -> pa.Array:
        return to_list_array(
            space.vectors(texts).ravel(), np.arange(len(texts) + 1) * dimensions
        )

    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    vectors = texts.withColumn(
        "vector", map_texts(embed, F.col("text"), "array<double>")
    )
    examples = vectors.groupBy("doc_id", "label").agg(
        F.min_by("vector", F.xxhash64("text")).alias("vector")
    )
    examples = examples.toArrow().sort_by("doc_id")
    matrix = pc.list_flatten(examples["vector"]).to_numpy().reshape(-1, dimensions)
    return QualityModel(space, matrix, examples["label"].to_numpy())


def with_quality_scores(
    docs: DataFrame, model: QualityModel, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed by :func:`knn_scores`. Null texts and texts without words score 0."""
    space = model.space
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (model.examples, model.labels)
    )

    def score(texts: pa.Array) -> pa.Array:
        has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        return pa.array(
            has_words
            * knn_scores(
                space.vectors(texts), *broadcast_examples.value, num_neighbours
            ).round(9)
        )

    return docs.withColumn("score", map_texts(score, sanitized_text(), "double"))


def knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of each unit vector's nearest examples, using blockwise exact cosine search.

    Examples tied with the k-th neighbour are included. Each weight is the cosine similarity divided by the squared
    cosine distance, so a few close examples outweigh many distant ones. The score falls back to the mean label if no
    example has a positive similarity, and to 0.5 if there are no examples.
    """
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    if not len(labels):
        return scores
    kth = max(len(labels) - num_neighbours, 0)
    block_rows = max(_MAX_BLOCK_CELLS // len(labels), 1)
    for start in range(0, len(vectors), block_rows):
        cosines = vectors[start : start + block_rows] @ examples.T
        cutoffs = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        rows, neighbours = np.nonzero(cosines >= cutoffs[:, None])
        similarities = cosines[rows, neighbours]
        weights = similarities / (1 - similarities + _MIN_DISTANCE) ** 2
        label_sums, weight_sums = (
            np.bincount(rows, values, len(cosines))
            for values in (weights * labels[neighbours], weights)
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + block_rows],
            where=weight_sums > 0,
        )
    return scores


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train the quality model on the labels of four out of five folds, then score every document."""
    docs = ensure_parallelism(read_corpus(spark, data_dir).select("doc_id", "text"))
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return with_quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
