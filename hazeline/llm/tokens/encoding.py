"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from hazeline.llm.common.arrays import (
    TokenizedTexts,
    to_list_array,
    bytes_to_strings,
    strings_to_bytes,
    lengths_to_offsets,
)

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in a byte-level vocabulary.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WORDS_PER_STRING = 256
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_RANK_MERGE_CHARS = 100_000


class Encoder:
    """Produce the same ids as the ``tokenizers`` library, without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges across a space that follows a printable character, and its ids are its
    merge ranks. In that case, each distinct word in a batch is encoded once by tiktoken with the same vocabulary,
    which takes a fraction of the time and memory. All other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = (
            _ranks(config["model"]["vocab"], self._added)
            if _is_plain_byte_level(config)
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of values and offsets."""
        if self._ranks is None:
            encoded = list(map(self._encode, texts.to_pylist()))
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        data, offsets = strings_to_bytes(texts)
        words = TokenizedTexts.cut(
            data, offsets, np.flatnonzero(_is_word_boundary(data[:-1], data[1:])) + 1
        )
        ids = self._encode_words(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _encode(self, text: str) -> np.ndarray:
        if self._ranks is None or len(text) > _MAX_RANK_MERGE_CHARS:
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._by_rank.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words that cannot merge, encode them together, and regroup the ids per word by byte offset."""
        data, offsets = strings_to_bytes(words)
        boundaries = offsets[1:-1]
        split_mask = ~_is_word_boundary(data[boundaries - 1], data[boundaries]) | (
            np.arange(len(boundaries)) % _WORDS_PER_STRING == 0
        )
        strings = bytes_to_strings(
            data, np.concatenate([[0], boundaries[split_mask], [len(data)]])
        )
        ids = np.concatenate(list(map(self._encode, strings.to_pylist())))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> Encoding:
        return Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        token_to_id = self._ranks | {
            token.encode(): token_id for token, token_id in self._added.items()
        }
        return np.bincount(
            list(token_to_id.values()), list(map(len, token_to_id))
        ).astype(np.int32)


def _is_word_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return (
        (prev_bytes >= ord("!")) & (prev_bytes <= ord("~")) & (next_bytes == ord(" "))
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model.get("merges", ())
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in added_tokens
        )
        and len(set(model["vocab"]) - {token["content"] for token in added_tokens})
        == 256 + len(merged_ids)
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
    )


def _ranks(vocab: dict[str, int], added_tokens: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ranks. The vocabulary encodes non-printable bytes, in order, as characters from U+0100."""
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
        if token not in added_tokens
    }
