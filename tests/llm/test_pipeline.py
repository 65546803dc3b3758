from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from hazeline.llm.common.staging import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    Document,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)

CLEAN_DOCS = [
    Document(i, generate_text(i, 150, lang), lang, f"site{i % 4}")
    for i, lang in enumerate([*SYLLABLES] * 12)
]
REJECTED_DOCS = [
    Document(-1, CLEAN_DOCS[0].text),
    Document(50, apply_random_edits(CLEAN_DOCS[3].text, 1, 0)),
    Document(51, "1 2 3"),
]


def test_each_stage_transforms_output_of_previous_stage(spark):
    docs_df = documents(
        spark, [*CLEAN_DOCS, *REJECTED_DOCS, *EDGE_CASE_ROWS]
    ).withColumns({"shard": F.lit("a"), "kept": F.lit(False)})
    input_dtypes, outputs = docs_df.dtypes, []
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())
    *filter_outputs, mixed_rows, sequences = outputs

    retained_ids = [
        {row.doc_id for row in rows}
        & {row.doc_id for row in CLEAN_DOCS + REJECTED_DOCS}
        for rows in filter_outputs
    ]
    assert [ids ^ {row.doc_id for row in CLEAN_DOCS} for ids in retained_ids] == [
        {-1, 50},
        {50},
        set(),
    ]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (filter_outputs[-1], mixed_rows)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    packed_doc_counts = Counter(
        piece.doc_id
        for sequence in sequences
        for piece in sequence.pieces
        if piece.start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in mixed_rows)


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []
