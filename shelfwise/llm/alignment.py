"""Word sequence matching: winnowing to find candidates, banded alignment to verify them."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the rightmost minimum hash per ``window`` (Schleimer et al., 2003)."""
    size = min(window, len(hashes))
    windows = sliding_window_view(hashes, size)
    return np.unique(
        np.arange(len(windows)) + size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    pattern: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, np.ndarray]:
    """Find the best local alignment (Smith-Waterman) within ``band`` of the given diagonal.

    On the diagonal, ``pattern[i]`` aligns with ``text[i + diagonal]``. Returns the score and one
    (pattern position, text position) row for each pair of matching symbols, in order.
    """
    width = 2 * band + 1
    text_indices = np.arange(len(pattern))[:, None] + np.arange(
        diagonal - band, diagonal + band + 1
    )
    is_match = (text.take(text_indices, mode="clip") == pattern[:, None]) & (
        text_indices >= 0
    )
    is_match &= text_indices < len(text)
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(width)

    # Row i + 1 corresponds to pattern[i]; the padding row and column stay zero.
    scores = np.zeros((len(pattern) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    pairs = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, text_indices[row, column]))
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), np.array(pairs[::-1], np.int64).reshape(-1, 2)
