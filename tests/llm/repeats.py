"""Helpers for generating synthetic near-duplicate passages and finding them by brute-force alignment."""

from collections.abc import Iterable

import numpy as np


def replaced(text: str, positions: Iterable[int]) -> str:
    positions = set(positions)
    return " ".join(
        f"not{word}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def find_duplicate_word_positions(
    text: str, source: str, include_outlier_matches: bool = False
) -> set[int]:
    """Return the word positions in all spans of 50 or more words that align to ``source`` with similarity >= 0.8.

    A span must start and end with a matching word. A match scores 1 and an edit -4, so a qualifying alignment
    scores at least 0. The score matrix has one row per start position. Matches outside the best local alignment
    count only if ``include_outlier_matches`` is set.
    """
    matches = np.array(text.split())[:, None] == np.array(source.split())
    if not include_outlier_matches:
        matches[_best_alignment_end(matches) :] = False
        matches[: len(matches) - _best_alignment_end(matches[::-1, ::-1])] = False
    scores = np.full((len(matches), matches.shape[1] + 1), -np.inf)
    gap_penalties = 4 * np.arange(matches.shape[1] + 1)
    positions = set()
    for i, is_match in enumerate(matches):
        match_scores = np.where(is_match, scores[:, :-1] + 1, -np.inf)
        match_scores[i, is_match] = 1
        for start in np.flatnonzero(match_scores[: max(i - 48, 0)].max(axis=1) >= 0):
            positions.update(range(start, i + 1))
        scores[:, 1:] = np.maximum(
            match_scores, np.maximum(scores[:, 1:], scores[:, :-1]) - 4
        )
        scores = np.maximum.accumulate(scores + gap_penalties, axis=1) - gap_penalties
    return positions


def _best_alignment_end(matches: np.ndarray) -> int:
    """Return the exclusive end word position of the best Smith-Waterman local alignment (match +1, edit -1)."""
    scores = [[0] * (matches.shape[1] + 1)]
    for substitution_scores in np.where(matches, 1, -1).tolist():
        prev_row, row = scores[-1], [0]
        for j, score in enumerate(substitution_scores):
            row.append(max(0, prev_row[j] + score, prev_row[j + 1] - 1, row[-1] - 1))
        scores.append(row)
    return int(np.max(scores, axis=1).argmax())


def get_removed_word_positions(row) -> set[int]:
    return {
        position
        for passage in row.passages
        for position in range(passage.start, passage.stop)
    }
