from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazeline.llm.classify import crf
from hazeline.llm.classify.crf import (
    FEATURE_BITS,
    ForwardBackwardResult,
    HashedFeatures,
    likelihood_gradients,
)
from hazeline.llm.classify.language import (
    LanguageTrainingConfig,
    document_languages,
    filter_by_language_score,
    identify_languages,
    train_language_model,
)
from hazeline.llm.classify.latent import fit_latent_space
from hazeline.llm.classify.quality import (
    knn_scores,
    quality_scores,
    train_quality_model,
    with_quality_scores,
)
from hazeline.llm.common.documents import read_corpus
from hazeline.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    Document,
    documents,
    generate_text,
)
from tests.rows import collect_sorted

LABELLED_DOCS = [
    Document(i, generate_text(i, 40, language), language)
    for i, language in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def language_model(spark):
    return train_language_model(
        documents(
            spark,
            [*LABELLED_DOCS, (99, "12 34", "dd"), (98, generate_text(1, 9), None)],
        )
    )


def compute_path_weights(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Return the unnormalised probability of every possible label path for one sequence."""
    paths = product(range(scores.shape[1]), repeat=len(scores))
    positions = range(len(scores))
    return {
        path: np.exp(
            (scores[positions, path] + transitions[(-1, *path[:-1]), path]).sum()
        )
        for path in paths
    }


@pytest.mark.parametrize("segment_words", [1, 3, 64])
def test_forward_backward_marginals_match_brute_force(monkeypatch, segment_words):
    monkeypatch.setattr(crf, "_SEGMENT_WORDS", segment_words)
    rng, starts = np.random.default_rng(0), [0, 7, 8]
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(4, 3)) + 4 * np.eye(4, 3)
    expected = []
    for sequence in np.split(scores, starts[1:]):
        weights = compute_path_weights(sequence, transitions)
        expected.append(
            sum(weight * np.eye(3)[list(path)] for path, weight in weights.items())
            / sum(weights.values())
        )
    assert ForwardBackwardResult.of(
        scores, transitions, np.isin(range(12), starts)
    ).marginals() == pytest.approx(np.vstack(expected))


def test_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = (0, 0, 1, 1)
    features = HashedFeatures.of(
        pa.array(["a", "theran", "ción", "a"]), pd.Series([], dtype=np.uint64)
    )
    params, direction = (
        [rng.normal(0, 0.1, shape) for shape in ((2, 2**FEATURE_BITS), (3, 2))]
        for _ in range(2)
    )

    def compute_log_likelihood(step: float) -> float:
        weights, transitions = (
            param + step * delta for param, delta in zip(params, direction)
        )
        path_weights = compute_path_weights(features.scores(weights), transitions)
        return np.log(path_weights[labels] / sum(path_weights.values()))

    gradients = likelihood_gradients(
        features, np.array(labels), np.arange(4) == 0, *params
    )
    directional_derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_log_likelihood(1e-5) - compute_log_likelihood(-1e-5)) / 2e-5, rel=1e-4
    )


def test_labels_language_spans_in_code_switched_text(spark, language_model):
    text = f"1. {generate_text(70, 30, 'aa')} -- {generate_text(71, 6, 'cc')} {generate_text(72, 14, 'bb').upper()}"
    (row,) = identify_languages(
        documents(spark, [(1, text, "cc")]), language_model
    ).collect()
    assert list(map(tuple, row.spans)) == [
        (1, 31, "aa"),
        (32, 38, "cc"),
        (38, 52, "bb"),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.6, abs=0.01))


def test_language_is_undetermined_only_for_texts_without_letters(spark, language_model):
    assert language_model.languages == list(SYLLABLES)
    for row in identify_languages(
        documents(spark, EDGE_CASE_ROWS).repartition(len(EDGE_CASE_ROWS)),
        language_model,
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == bool(row.spans)
            == has_letter
        )


def test_language_filter_drops_texts_without_dominant_language(spark, language_model):
    multilingual_text = " ".join(
        generate_text(1, 20, language) for language in SYLLABLES
    )
    docs_df = documents(
        spark,
        [
            (1, generate_text(5, 20, "bb"), None),
            (2, multilingual_text),
            (3, None),
            (4, "42"),
        ],
    )
    assert collect_sorted(
        filter_by_language_score(docs_df, language_model), "doc_id"
    ) == [(1,)]
    assert collect_sorted(
        filter_by_language_score(docs_df, train_language_model(docs_df.limit(0))),
        "doc_id",
    ) == [(1,), (2,)]


def test_language_training_depends_only_on_texts_and_labels(spark):
    config = LanguageTrainingConfig(documents_per_language=5, steps=5)
    modified_rows = [
        row._replace(doc_id=None, source="other") for row in reversed(LABELLED_DOCS)
    ]
    model_a, model_b = (
        train_language_model(documents(spark, rows), config)
        for rows in (LABELLED_DOCS, modified_rows)
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_pdf = (
        document_languages(spark, medium_dir)
        .join(read_corpus(spark, medium_dir), "doc_id")
        .toPandas()
    )
    assert 0.28 < predictions_pdf.held_out.mean() < 0.38
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() > 0.98


def test_blockwise_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    vectors, examples = (
        matrix / np.linalg.norm(matrix, axis=1)[:, None]
        for matrix in rng.normal(size=(2, 1500, 6))
    )
    labels = rng.integers(2, size=1500).astype(float)
    similarities = vectors @ examples.T
    top_indices = np.argsort(-similarities)[:, :7]
    top_similarities = np.take_along_axis(similarities, top_indices, axis=1)
    expected = np.average(
        labels[top_indices],
        axis=1,
        weights=top_similarities / (1.01 - top_similarities) ** 2,
    )
    assert knn_scores(vectors, examples, labels, 7) == pytest.approx(expected)


def test_knn_includes_ties_and_falls_back_to_mean_label_without_neighbours():
    examples = np.array([[1.0, 0]] * 4 + [[0, 1]])
    labels = np.array([1.0, 0, 0, 0, 1])
    assert knn_scores(
        np.array([[1.0, 0], [-1, 0]]), examples, labels, 1
    ) == pytest.approx([0.25, 0.4])
    assert knn_scores(examples[:1], examples[:0], labels[:0], 1) == [0.5]


def test_latent_space_is_independent_of_partitioning(spark):
    space_a, space_b = (
        fit_latent_space(documents(spark, LABELLED_DOCS).repartition(num_partitions))
        for num_partitions in (1, 5)
    )
    assert np.array_equal(space_a.projection, space_b.projection)


def test_quality_model_caps_sample_size_and_handles_edge_case_labels_and_texts(spark):
    # The spam is synthetic test data.
    rows = [
        (
            i,
            (
                generate_text(i, 60)
                if i % 2
                else generate_text(i, 60).upper().replace(" ", "!!! ")
            ),
        )
        for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(40)] * 2 + [(41, None), (None, 0), (777, 1)]
    docs_df = documents(spark, [*rows, rows[1], (70, None), (71, " \n")])
    model = train_quality_model(
        docs_df,
        create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        max_examples=20,
    )
    assert len(model.labels) == 20
    scores = dict(
        collect_sorted(with_quality_scores(docs_df, model), "doc_id", "score")
    )
    assert [round(scores[i]) for i in range(60)] == [i % 2 for i in range(60)]
    assert scores[70] == scores[71] == 0


def test_quality_recall_per_class_on_held_out_documents(spark, medium_dir):
    scored_df = quality_scores(spark, medium_dir).join(
        read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert held_out_pdf.score.between(0, 1).all()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.85
