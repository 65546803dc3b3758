"""Latent semantic analysis: embed texts as low-dimensional unit vectors via a truncated SVD of the term matrix.

Terms are hashed into a fixed number of columns. Each task accumulates a partial Gram matrix, and the singular vectors
are computed from the total, whose size is independent of the corpus size. The sums are integers, so they do not depend
on partitioning or row order either.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.llm.common.arrays import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    positions_in_row,
    row_indices,
    splitmix64,
    text_slices,
)
from hazeline.llm.common.documents import sanitized_text

# The first half of the columns holds word features, the second half shape and repetition features.
NUM_TERMS = 1024

_QUANTIZATION_LEVELS = 255
_TEXTS_PER_MATRIX = 2048
_WORD_LENGTH_BINS = [2, 4, 7, 12, 25]
# A word shape replaces each run of uppercase letters, other letters or digits with one symbol and keeps the rest.
_WORD_SHAPE_SYMBOLS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\pN+": "9",
}
_TERM_SUMS_SCHEMA = "term bigint, sums array<bigint>"


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``projection`` maps term weights to the latent dimensions and includes the IDF weights."""

    projection: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if it has no words."""
        vectors = np.vstack(
            [weights @ self.projection for weights in _term_weights(texts)]
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def fit_latent_space(docs: DataFrame, dimensions: int = 48) -> LatentSpace:
    """Compute the top right singular vectors of the corpus TF-IDF matrix in one pass over the texts."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_TERMS, NUM_TERMS + 1), np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in text_slices(batch["text"])
        ):
            for weights in _term_weights(texts):
                sums[:, :-1] += (weights.T @ weights).astype(np.int64)
                sums[:, -1] += np.count_nonzero(weights, axis=0)
        terms = np.flatnonzero(sums[:, -1])
        yield _sums_to_batch(terms, sums[terms])

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + _sums_to_matrix(batch["sums"]).sum(axis=0, keepdims=True)
        yield _sums_to_batch(batch["term"][:1], total)

    partial_sums = docs.select(sanitized_text().alias("text")).mapInArrow(
        compute_partial_sums, _TERM_SUMS_SCHEMA
    )
    totals = (
        partial_sums.groupBy("term")
        .applyInArrow(merge_partial_sums, _TERM_SUMS_SCHEMA)
        .toArrow()
        .sort_by("term")
    )
    terms = totals["term"].to_numpy()
    sums = _sums_to_matrix(totals["sums"])
    idf = 1 + np.log((1 + docs.count()) / (1 + sums[:, -1]))
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, terms] * idf * idf[:, None])
    top_components = eigenvectors[:, eigenvalues > 1e-9 * eigenvalues.max(initial=0)][
        :, ::-1
    ][:, :dimensions]
    projection = np.zeros((NUM_TERMS, dimensions))
    projection[terms, : top_components.shape[1]] = top_components * idf[:, None]
    return LatentSpace(projection)


def _term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield matrices with one row per text, holding the quantized square roots of its relative term frequencies."""
    for start in range(0, len(texts), _TEXTS_PER_MATRIX):
        counts = _term_counts(
            TokenizedTexts.of(texts[start : start + _TEXTS_PER_MATRIX])
        )
        yield np.rint(
            _QUANTIZATION_LEVELS
            * np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )


def _term_counts(tokens: TokenizedTexts) -> np.ndarray:
    """Count hashed features per text: words, word shapes with length, shape bigrams, and repetition flags."""
    shapes = tokens.vocabulary
    for pattern, symbol in _WORD_SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    length_bins = np.searchsorted(
        _WORD_LENGTH_BINS, pc.utf8_length(tokens.vocabulary), "right"
    )
    shapes = hash_strings(shapes)[tokens.codes]
    length_hashes = splitmix64(length_bins)[tokens.codes]
    hashes = tokens.hashes()
    rows = row_indices(tokens.offsets)
    is_first = positions_in_row(tokens.offsets) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first, np.uint64(0), np.roll(values, 1))

    is_repeated_bigram = pd.Index(
        splitmix64(lag(hashes) + rows.view(np.uint64)) + hashes
    ).duplicated()
    repetition = splitmix64(is_repeated_bigram + 2 * (hashes == lag(hashes)))
    num_bins = NUM_TERMS // 2
    num_texts = len(tokens.offsets) - 1

    def count_terms(terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows * num_bins + terms.view(np.int64) % num_bins,
            minlength=num_texts * num_bins,
        ).reshape(num_texts, num_bins)

    form_counts = (
        count_terms(shapes + length_hashes)
        + count_terms(splitmix64(lag(shapes)) ^ shapes)
        + count_terms(repetition)
    )
    return np.hstack([count_terms(hashes), form_counts])


def _sums_to_batch(terms, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "term": terms,
            "sums": to_list_array(
                sums.ravel(), np.arange(len(sums) + 1) * (NUM_TERMS + 1)
            ),
        }
    )


def _sums_to_matrix(sums) -> np.ndarray:
    return pc.list_flatten(sums).to_numpy().reshape(-1, NUM_TERMS + 1)
