"""Token counting for SentencePiece BPE models, vectorised over the distinct pre-tokens of each batch."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hazeline.llm.common.arrays import (
    TokenizedTexts,
    strings_to_bytes,
    strings_to_code_points,
    row_sums,
)
from hazeline.llm.common.documents import map_texts, read_corpus, sanitized_text
from hazeline.llm.tokens.merging import MergeRules
from hazeline.llm.tokens.vocabularies import read_tokenizer_file
from hazeline.operators.skew import ensure_parallelism

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the first code point of each UTF-8 encoded length (1 to 4 bytes).
_SPACE_MARKER = "▁"
_UTF8_LENGTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]


class TokenCounter:
    """Count tokens for a BPE model with byte fallback. SentencePiece normalises the text; merges are applied here."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        reserved_checks = processor.is_control, processor.is_unknown, processor.is_byte
        vocab = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._rules = MergeRules(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        self._characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._unknown = processor.unk_id()

        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        )
        probe_text = "".join(list(vocab)[::50]) + chr(sys.maxunicode)
        if spans_words or self(pa.array([probe_text]))[0].as_py() != len(
            processor.encode(probe_text)
        ):
            raise ValueError(
                "Counting needs a BPE model with byte fallback whose pieces do not span words."
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._pre_tokens(texts)
        code_points, offsets = strings_to_code_points(words.vocabulary)
        symbol_lookup = np.full(sys.maxunicode + 1, self._unknown, np.int32)
        symbol_lookup[list(self._characters)] = list(self._characters.values())
        symbols = symbol_lookup[code_points]
        counts = self._rules.surviving_symbols(symbols, offsets)
        # Out-of-vocabulary characters are never merged and fall back to one token per UTF-8 byte.
        oov_indices = np.flatnonzero(symbols == self._unknown)
        extra_bytes = (
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, code_points[oov_indices], "right")
            - 1
        )
        np.add.at(
            counts, np.searchsorted(offsets, oov_indices, "right") - 1, extra_bytes
        )
        return pa.array(row_sums(counts[words.codes], words.offsets))

    def _pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise the texts and split before each run of spaces, since no piece can span that boundary."""
        data, offsets = strings_to_bytes(
            pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        first, second, third = _SPACE_MARKER.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return TokenizedTexts.cut(
            data, offsets, spaces[np.diff(spaces, prepend=-4) != 3]
        )


def with_token_counts(docs: DataFrame, model_file: str = MODEL_FILE) -> DataFrame:
    """Add ``n_tokens``, excluding BOS and EOS tokens. Special token strings in a text are treated as plain text.

    Null and empty texts have zero tokens. Rows are counted independently, without a shuffle.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts(
            TokenCounter(read_tokenizer_file(model_file)), sanitized_text(), "bigint"
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str = MODEL_FILE, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length ``limit``."""
    counted = with_token_counts(
        ensure_parallelism(read_corpus(spark, data_dir)), model_file
    )
    n_bytes = F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes")
    return counted.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
