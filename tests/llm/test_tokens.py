"""Check token counts and packed sequences against the reference tokenizer libraries."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazeline.llm.common.arrays import lengths_to_offsets
from hazeline.llm.tokens.best_fit import best_fit_decreasing
from hazeline.llm.tokens.counts import (
    MODEL_FILE,
    TokenCounter,
    token_counts,
    with_token_counts,
)
from hazeline.llm.tokens.encoding import Encoder
from hazeline.llm.tokens.merging import MergeRules
from hazeline.llm.tokens.packing import (
    TOKENIZER_FILE,
    PackingConfig,
    pack_sequences,
    packed_pieces,
)
from hazeline.llm.tokens.vocabularies import read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    Document,
    documents,
    generate_text,
)
from tests.rows import collect_sorted, stored_rows

SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(
    model_proto=read_tokenizer_file(MODEL_FILE)
)
PIECE_COUNTER = TokenCounter(read_tokenizer_file(MODEL_FILE))
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "▁",
    " ",
    "the",
    "ing",
    "a",
    "'s",
    "'",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    min_size=1,
)


@cache
def encoders(file: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer_file(file)), Tokenizer.from_buffer(
        read_tokenizer_file(file)
    )


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in stored_rows(data_dir, "documents")}


def reference_token_ids(text: str | None, file: str = TOKENIZER_FILE) -> list[int]:
    return encoders(file)[1].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_token_counts_match_sentencepiece(texts):
    assert PIECE_COUNTER(pa.array(texts)).to_pylist() == [
        len(SENTENCEPIECE_PROCESSOR.encode(text)) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(*[st.tuples(st.integers(0, 3), st.integers(0, 3))] * 2),
    st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=20), min_size=1),
)
def test_vectorised_and_heap_based_bpe_merges_agree(rules, sequences):
    args = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    results = {
        tuple(MergeRules(rules).surviving_symbols(*args, array_steps=steps))
        for steps in (0, 2, 99)
    }
    assert len(results) == 1


def test_counts_tokens_of_every_document_without_truncation(spark, small_dir):
    counted_rows = with_token_counts(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [row.n_tokens for row in counted_rows] == [
        len(SENTENCEPIECE_PROCESSOR.encode(row.text or "")) for row in counted_rows
    ]
    rows = [
        (doc_id, text, len(SENTENCEPIECE_PROCESSOR.encode(text)))
        for doc_id, text in read_document_texts(small_dir).items()
    ]
    result_df = token_counts(spark, small_dir)
    assert collect_sorted(result_df, *result_df.columns) == sorted(
        (doc_id, len(text.encode()), n, n > 4096) for doc_id, text, n in rows
    )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
@example(
    texts=[
        "a" + " " * 1_100_000 + "b c",
        " ".join(f"a{chr(code_point)}1" for code_point in range(0xE000, 0x34000, 7)),
    ]
)
def test_token_ids_match_huggingface_tokenizers(file, texts):
    ids, offsets = encoders(file)[0](pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, file) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60), st.sampled_from([32, 37]))
def test_best_fit_decreasing_matches_naive_implementation(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *[Document(5, generate_text(5, 100))] * 150]
    docs_df = documents(spark, rows).selectExpr("*", "'mine' AS shard")
    config = PackingConfig(max_tokens=96, shard_bytes=30_000)
    sequences, repartitioned_sequences = (
        sorted(pack_sequences(docs_df.repartition(num_partitions), config).collect())
        for num_partitions in (1, 5)
    )
    assert sequences == repartitioned_sequences
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert (piece.offset, piece.length) == (
                offset,
                min(96, piece.doc_tokens - piece.start),
            )
            chunks_by_doc[piece.doc_id, piece.doc_no][piece.start] = ids[
                offset : (offset := offset + piece.length)
            ]
        assert len(ids) == (96 if offset.bit_count() > 1 else offset)
    unpacked = Counter(
        (doc_id, *sum(map(chunks.get, sorted(chunks)), []))
        for (doc_id, _), chunks in chunks_by_doc.items()
    )
    assert unpacked == Counter(
        (row.doc_id, *reference_token_ids(row.text), 0) for row in rows
    )


def test_packed_corpus_has_low_padding_and_valid_checksums(spark, small_dir):
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 0], "<u4")
        for doc_id, text in read_document_texts(small_dir).items()
    }
    pieces = packed_pieces(spark, small_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        sum(map(len, ids_by_doc.values()))
        == total_tokens
        > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_empty_dataframe_produces_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
