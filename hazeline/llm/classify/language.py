"""Word-level language identification with a conditional random field (CRF), for texts that may switch languages.

Corpora label documents, not words. The CRF is therefore trained on synthetic sequences built by concatenating word
spans from labelled documents, which teaches it both the features of each language and how rarely a text switches.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.classify.crf import (
    FEATURE_BITS,
    AdaGrad,
    ForwardBackwardResult,
    HashedFeatures,
    likelihood_gradients,
)
from hazeline.llm.common.arrays import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    positions_in_row,
    row_sums,
    row_indices,
    run_offsets,
    splitmix64,
)
from hazeline.llm.common.documents import (
    in_fold,
    map_texts,
    read_corpus,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from hazeline.operators.skew import ensure_parallelism
from hazeline.sources.inputs import create_local_dataframe

UNDETERMINED = "und"

_OVERSAMPLING_FACTOR = 2
_LEXICON_WORDS_PER_LANGUAGE = 500
_RUNS_PER_STEP = 160
_MEAN_RUN_WORDS = 12
_RUNS_PER_SEQUENCE = 2
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.3
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, stop: bigint, lang: string>>>"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training limits: the average number of documents sampled per language, the excerpt length and the step count.

    A corpus with more than ``max_languages`` distinct labels is rejected.
    """

    documents_per_language: int = 1000
    excerpt_chars: int = 600
    max_languages: int = 256
    steps: int = 150
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    def verdict(self) -> Column:
        """Return the prediction for the ``text`` column as a struct of the fields :func:`identify_languages` adds."""
        return map_texts(self._label, sanitized_text(), _PREDICTION_SCHEMA)

    def _label(self, texts: pa.Array) -> pa.Array:
        words, positions = _extract_alphabetic_words(texts)
        row_ids = row_indices(words.offsets)
        scores = HashedFeatures.of(words.vocabulary, self.lexicon).scores(self.weights)
        marginals = ForwardBackwardResult.of(
            scores[words.codes], self.transitions, positions_in_row(words.offsets) == 0
        ).marginals()

        label_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(words.offsets)
        expected_counts = np.array(
            [
                np.bincount(row_ids, probabilities, len(texts))
                for probabilities in marginals.T
            ]
        )
        doc_labels = np.where(
            word_counts > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        doc_scores = np.where(
            doc_labels < len(self.languages),
            expected_counts.max(axis=0) / np.maximum(word_counts, 1),
            0,
        ).round(9)

        word_labels = marginals.argmax(axis=1)
        span_offsets = run_offsets(row_ids, word_labels)
        span_fields = (
            positions[span_offsets[:-1]],
            positions[span_offsets[1:] - 1] + 1,
            label_names.take(word_labels[span_offsets[:-1]]),
        )
        spans = pa.StructArray.from_arrays(span_fields, ["start", "stop", "lang"])
        prediction = (
            label_names.take(doc_labels),
            doc_scores,
            to_list_array(spans, np.searchsorted(span_offsets, words.offsets)),
        )
        return pa.StructArray.from_arrays(prediction, ["lang_pred", "score", "spans"])


def train_language_model(
    labelled_docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with no label or no letters. Row order does not affect the model."""
    sample = _sample_excerpts(labelled_docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words, _ = _extract_alphabetic_words(sample["excerpt"].combine_chunks())
    word_labels = labels[row_indices(words.offsets)]
    lexicon = _build_lexicon(hash_strings(words.vocabulary)[words.codes], word_labels)

    n_labels = max(len(languages), 1)
    rng = np.random.default_rng(config.seed)
    weights = AdaGrad((n_labels, 2**FEATURE_BITS), _WEIGHT_RATE)
    transitions = AdaGrad((n_labels + 1, n_labels), _TRANSITION_RATE)
    for _ in range(config.steps if len(words.codes) else 0):
        batch_indices, is_start = _sample_training_batch(words.offsets, rng)
        features = HashedFeatures.of(
            words.vocabulary.take(words.codes[batch_indices]), lexicon
        )
        gradients = likelihood_gradients(
            features,
            word_labels[batch_indices],
            is_start,
            weights.values,
            transitions.values,
        )
        weights.climb(gradients[0])
        transitions.climb(gradients[1])
    return LanguageModel(
        languages.tolist(), lexicon, weights.values, transitions.values
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the dominant language), ``score`` (its expected fraction of the words) and ``spans``.

    ``spans`` lists single-language runs as zero-based word positions with an exclusive stop. Words with no letters get
    no language. Ties go to the language that sorts first. A text with no letters is labelled ``und`` with score 0, as
    is every text if the model had no training data.
    """
    wrapped = wrap_rows(docs, verdict=model.verdict())
    return unwrap_rows(
        wrapped,
        **{name: F.col("verdict")[name] for name in ("lang_pred", "score", "spans")},
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score``. An untrained model keeps any row with a letter."""
    if not model.languages:
        return docs.where(_has_letter())
    prediction = model.verdict()
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    predictions = identify_languages(
        ensure_parallelism(docs), train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _sample_excerpts(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Collect a bounded, stratified sample: excerpts of each language's lowest-hash texts, at hash-derived offsets.

    Each language's document count sets a hash threshold for prefiltering, so only about twice the sample is sorted.
    """
    text = F.col("text")
    labelled_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna(subset="lang")
    language_counts = (
        labelled_docs.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(language_counts) > config.max_languages:
        raise ValueError(
            f"The corpus has more than {config.max_languages} language labels."
        )
    sampling_rates = [
        (language, _OVERSAMPLING_FACTOR * config.documents_per_language / count)
        for language, count in language_counts
    ]
    sampling_rates = create_local_dataframe(
        labelled_docs.sparkSession, sampling_rates, "lang string, chance double"
    )
    docs_with_rates = labelled_docs.join(F.broadcast(sampling_rates), "lang")

    text_hash = F.shiftrightunsigned(F.xxhash64(text, F.lit(config.seed)), 1)
    start = (
        text_hash % (F.greatest(F.length(text) - config.excerpt_chars, F.lit(0)) + 1)
    ).cast("int") + 1
    excerpt = text.substr(start, F.lit(config.excerpt_chars)).alias("excerpt")
    sampling_key = (text_hash / 2.0**63 / F.col("chance")).alias("place")
    candidates = (
        docs_with_rates.where((sampling_key < 1) & _has_letter())
        .select("lang", sampling_key, excerpt)
        .distinct()
    )
    return (
        candidates.orderBy("place", "lang")
        .limit(config.documents_per_language * len(language_counts))
        .toArrow()
    )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words that contain a letter, lowercased and stripped of non-letters, and their original positions."""
    words = TokenizedTexts.of(texts)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", "")
    )
    normalized = pc.if_else(
        pc.match_substring_regex(normalized, r"\pL"), normalized, None
    ).dictionary_encode()
    codes = normalized.indices.fill_null(-1).to_numpy()[words.codes]
    has_letter = codes >= 0
    offsets = lengths_to_offsets(row_sums(has_letter, words.offsets))
    return (
        TokenizedTexts(codes[has_letter], offsets, normalized.dictionary),
        positions_in_row(words.offsets)[has_letter],
    )


def _build_lexicon(word_hashes: np.ndarray, labels: np.ndarray) -> pd.Series:
    """Map each word that is among a language's most frequent to a combined hash of all such languages."""
    counts = (
        pd.DataFrame({"word": word_hashes, "language": splitmix64(labels)})
        .groupby(["word", "language"])
        .size()
    )
    top_words = (
        counts[counts > 1]
        .sort_values(ascending=False, kind="stable")
        .groupby("language")
        .head(_LEXICON_WORDS_PER_LANGUAGE)
    )
    return (
        top_words.index.to_frame(index=False)
        .groupby("word")["language"]
        .sum()
        .astype(np.uint64)
    )


def _sample_training_batch(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word spans from random excerpts, returning their word indices and a mask of sequence starts."""
    starts = rng.integers(offsets[-1], size=_RUNS_PER_STEP)
    max_lengths = offsets[np.searchsorted(offsets, starts, "right")] - starts
    span_offsets = lengths_to_offsets(
        np.minimum(rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP), max_lengths)
    )
    starts_sequence = rng.random(_RUNS_PER_STEP) < 1 / _RUNS_PER_SEQUENCE
    starts_sequence[0] = True
    return starts[row_indices(span_offsets)] + positions_in_row(
        span_offsets
    ), starts_sequence[row_indices(span_offsets)] & (
        positions_in_row(span_offsets) == 0
    )
