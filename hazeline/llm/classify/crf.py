"""A linear-chain conditional random field (CRF) that labels words using character features and neighbouring words.

Sequences are batched by concatenating them into one chain, with ``is_start`` marking the first word of each.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from hazeline.llm.common.arrays import (
    RollingHasher,
    strings_to_code_points,
    hash_strings,
    row_indices,
    splitmix64,
)

FEATURE_BITS = 17

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_SEGMENT_WORDS = 64


class HashedFeatures(NamedTuple):
    """Hashed feature indices: n-grams per character, and affixes, the whole word and its lexicon entry per word."""

    of_characters: list[np.ndarray]
    of_words: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon: pd.Series) -> Self:
        """Extract features from ``words``, which must not contain empty strings.

        ``lexicon`` maps a word's hash to a combined hash of the languages in which the word is frequent.
        """
        characters, offsets = strings_to_code_points(words)
        hasher = RollingHasher(splitmix64(characters))
        positions = np.arange(len(characters))
        starts = offsets[:-1]
        stops = offsets[1:]
        word_ends = offsets[row_indices(offsets) + 1]
        word_hashes = hash_strings(words)
        language_hashes = np.append(lexicon.to_numpy(), np.uint64(0))[
            lexicon.index.get_indexer(word_hashes)
        ]
        ngrams = (
            hasher(positions, np.minimum(positions + size, word_ends))
            for size in _NGRAM_SIZES
        )
        prefixes = (
            hasher(starts, np.minimum(starts + size, stops)) for size in _AFFIX_SIZES
        )
        suffixes = (
            hasher(np.maximum(stops - size, starts), stops) for size in _AFFIX_SIZES
        )
        feature_groups = enumerate(
            [*ngrams, *prefixes, *suffixes, word_hashes, language_hashes]
        )
        feature_ids = [
            (hashes.astype(np.int32) ^ group_id) & (2**FEATURE_BITS - 1)
            for group_id, hashes in feature_groups
        ]
        return cls(
            feature_ids[: len(_NGRAM_SIZES)], feature_ids[len(_NGRAM_SIZES) :], offsets
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores: the sum of a word's feature weights, for each word and label."""
        scores = np.zeros((len(self.offsets) - 1, len(weights)))
        for label, label_weights in enumerate(weights if len(scores) else ()):
            char_scores = sum(
                label_weights[feature_ids] for feature_ids in self.of_characters
            )
            word_scores = sum(
                label_weights[feature_ids] for feature_ids in self.of_words
            )
            scores[:, label] = (
                np.add.reduceat(char_scores, self.offsets[:-1]) + word_scores
            )
        return scores

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per label and feature over the words with that feature (the transpose of :meth:`scores`)."""
        word_ids = [row_indices(self.offsets)] * len(self.of_characters) + [
            np.arange(len(values))
        ] * len(self.of_words)
        word_ids, feature_ids = np.concatenate(word_ids), np.concatenate(
            [*self.of_characters, *self.of_words]
        )
        return np.array(
            [
                np.bincount(feature_ids, label_values[word_ids], 2**FEATURE_BITS)
                for label_values in values.T
            ],
            np.float32,
        )


@dataclass(frozen=True)
class ForwardBackwardResult:
    """Output of the forward-backward algorithm. ``transitions`` has a row per previous label, then a start row."""

    is_start: np.ndarray
    transitions: np.ndarray
    potentials: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, transition_scores: np.ndarray, is_start: np.ndarray
    ) -> Self:
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(transition_scores)
        steps = transitions[:-1]
        is_end = np.roll(is_start, -1)
        forward = _forward_messages(potentials, is_start, steps, transitions[-1])
        backward = _forward_messages(
            potentials[::-1], is_end[::-1], steps.T, np.ones(len(steps))
        )[::-1]
        return cls(is_start, transitions, potentials, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the word's full sequence."""
        beliefs = self.from_left * self.potentials * self.from_right
        return beliefs / beliefs.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        non_starts = np.flatnonzero(~self.is_start)
        left = (self.from_left * self.potentials)[non_starts - 1]
        right = (self.potentials * self.from_right)[non_starts]
        normalizers = (left @ self.transitions[:-1] * right).sum(axis=1, keepdims=True)
        return np.vstack(
            [
                (left / normalizers).T @ right * self.transitions[:-1],
                self.marginals()[self.is_start].sum(0),
            ]
        )


class AdaGrad:
    """Gradient ascent with per-parameter learning rates that decay as squared gradients accumulate."""

    def __init__(self, shape: tuple[int, ...], learning_rate: float):
        self.values = np.zeros(shape, np.float32)
        self._squares = np.ones(shape, np.float32)
        self._rate = learning_rate

    def climb(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        self.values += self._rate * gradient / np.sqrt(self._squares)


def likelihood_gradients(
    features: HashedFeatures,
    labels: np.ndarray,
    is_start: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients for the weights and transitions as observed minus expected counts."""
    posterior = ForwardBackwardResult.of(
        features.scores(weights), transitions, is_start
    )
    observed = np.zeros(transitions.shape)
    np.add.at(observed, (np.where(is_start, -1, np.roll(labels, 1)), labels), 1)
    residuals = np.eye(len(weights))[labels] - posterior.marginals()
    return features.totals(residuals), observed - posterior.expected_transitions()


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, steps: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message: the evidence about its label from the preceding words.

    The chain is split into segments that are vectorized together, so one long text costs no more than many short ones.
    Each segment starts from the preceding segment's final message in the previous pass, and passes repeat until these
    messages converge. The influence of earlier words decays quickly, so two passes are usually enough.
    """
    n_words, n_labels = potentials.shape
    padding = -n_words % _SEGMENT_WORDS
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    segments = padded.reshape(-1, _SEGMENT_WORDS, n_labels).transpose(1, 2, 0).copy()
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, _SEGMENT_WORDS)
        .T.copy()
    )
    messages = np.empty_like(segments)
    incoming = np.ones(segments.shape[1:])
    while True:
        message = incoming
        for position in range(_SEGMENT_WORDS):
            messages[position] = np.where(is_start[position], initial[:, None], message)
            belief = messages[position] * segments[position]
            message = steps.T @ (belief / belief.sum(axis=0))
        previous = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(incoming, previous, rtol=1e-10, atol=0):
            return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]
