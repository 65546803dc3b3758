"""Ragged numpy arrays and 64-bit hashes, for the work inside a task.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays of an operator take some tens of bytes per byte of text, so texts are taken in slices.
SLICE_BYTES = 3 << 20

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """The place of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty row."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    changes = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return (
        np.concatenate([[0], changes, [len(columns[0])]])
        if len(columns[0])
        else np.zeros(1, np.int64)
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of strings as a ragged array, without copying them."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][
        : len(strings) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The reverse of :func:`bytes_of`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def strings_to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = strings_to_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings)
    )


def text_slices(texts: pa.Array) -> list[slice]:
    """Cut a batch between texts into slices of about ``SLICE_BYTES``."""
    starts = lengths_to_offsets(pc.binary_length(texts))[:-1]
    return [
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // SLICE_BYTES))
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every bit depends on all others (SplitMix64)."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = strings_to_bytes(strings)
    return splitmix64(
        row_sums(splitmix64(positions_in_row(offsets) << 8 | data), offsets)
    )


class RollingHasher:
    """Hashes any stretches of a sequence of hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._prefixes = np.insert(np.cumsum(hashes * powers), 0, 0)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._prefixes[stops] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


class TokenizedTexts(NamedTuple):
    """Texts as ragged ``codes`` into a ``vocabulary``, so that work on a word is done once for all its occurrences."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
        counts = row_sums(is_word, lengths_to_offsets(pieces.value_lengths()))
        return cls._encoded(
            pieces.flatten().filter(is_word), lengths_to_offsets(counts)
        )

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> Self:
        """Split ragged bytes before the given positions, keeping every byte."""
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[cuts] = is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        return cls._encoded(
            bytes_to_strings(data, edges), np.searchsorted(edges, offsets)
        )

    @classmethod
    def _encoded(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """A hash of each word that ignores the case of A to Z."""
        return hash_strings(pc.ascii_lower(self.vocabulary))[self.codes]
