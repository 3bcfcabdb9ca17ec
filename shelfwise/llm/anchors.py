"""Sample a sparse set of suffixes that is sufficient to find all long repeats in a text.

Each sliding window selects one of its positions as its *anchor*, based only on its content (a
minimizer; Roberts et al., 2004). Identical windows therefore have anchors at the same offset, and
the suffixes starting there share a prefix. Adjacent windows usually select the same anchor, so a
suffix array over the anchors is about 80 times smaller than a full one and misses no repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm.arrays import GOLDEN_RATIO_64, is_run_start
from shelfwise.llm.text import TextBatch

_HASHED_BYTES = 8
_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class SamplingConfig:
    """Window size (``length``) and minimum span from anchor to window end (``depth``), in bytes."""

    length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not _HASHED_BYTES <= self.depth < self.length:
            raise ValueError(
                f"the depth must be at least {_HASHED_BYTES} and below the length"
            )

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.depth


@dataclass(frozen=True)
class Anchors:
    """Each anchor's ``position`` in a batch, and the consecutive windows that select it.

    ``windows`` is the window count, and the first starts ``behind`` bytes before the anchor. In
    periodic text, consecutive identical runs collapse into one entry, counted by ``repeats``.
    """

    position: np.ndarray
    behind: np.ndarray
    windows: np.ndarray
    repeats: np.ndarray


def find_anchors(batch: TextBatch, sampling: SamplingConfig) -> Anchors:
    """Return the anchors of all windows that don't cross a text boundary."""
    minimizers = _find_minimizers(batch, sampling)
    for start, end in zip(
        batch.starts.tolist(), (batch.starts + batch.lengths).tolist()
    ):
        minimizers[max(start, end - sampling.length + 1) : end + 1] = -1
    minimizers[:1] = -1

    run_starts = np.flatnonzero(is_run_start(minimizers))
    run_lengths = np.diff(run_starts, append=len(minimizers))
    within_text = minimizers[run_starts] >= 0
    run_starts = run_starts[within_text]
    run_lengths = run_lengths[within_text]
    offsets = minimizers[run_starts] - run_starts

    group_starts = np.flatnonzero(
        ~_repeats_previous_anchor(
            batch.data, run_starts, offsets, run_lengths, sampling
        )
    )
    repeats = np.diff(group_starts, append=len(run_starts))
    return Anchors(
        (run_starts + offsets)[group_starts],
        offsets[group_starts],
        run_lengths[group_starts],
        repeats,
    )


def _find_minimizers(batch: TextBatch, sampling: SamplingConfig) -> np.ndarray:
    """Return the position of each window's leftmost minimum 8-byte hash within ``sampling.reach``."""
    num_windows = max(len(batch.raw) - sampling.length + 1, 0)
    minimizers = np.empty(num_windows, np.int32)
    positions = np.arange(_BLOCK + sampling.reach, dtype=np.uint64)
    for start in range(0, num_windows, _BLOCK):
        size = min(_BLOCK, num_windows - start) + sampling.reach
        min_hashes = (
            np.ndarray(size, "<u8", batch.raw, start, strides=1) * GOLDEN_RATIO_64
        )
        min_hashes &= ~_POSITION_MASK
        min_hashes |= positions[:size]
        span = 1
        while span <= sampling.reach:
            step = min(span, sampling.reach + 1 - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        minimizers[start : start + _BLOCK] = (min_hashes & _POSITION_MASK) + np.uint64(
            start
        )
    return minimizers


def _repeats_previous_anchor(
    data: np.ndarray,
    run_starts: np.ndarray,
    offsets: np.ndarray,
    run_lengths: np.ndarray,
    sampling: SamplingConfig,
) -> np.ndarray:
    """Return a mask of anchors whose windows directly follow and duplicate the previous anchor's."""
    is_repeat = np.zeros(len(run_starts), bool)
    is_candidate = (
        (np.diff(run_starts) == run_lengths[1:])
        & (np.diff(offsets) == 0)
        & (np.diff(run_lengths) == 0)
    )
    candidates = np.flatnonzero(is_candidate) + 1
    width = sampling.length + sampling.reach
    spans = sliding_window_view(np.pad(data, (0, width)), width)
    for start in range(0, len(candidates), _BLOCK):
        indices = candidates[start : start + _BLOCK]
        is_mismatch = spans[run_starts[indices]] != spans[run_starts[indices - 1]]
        in_run = (
            np.arange(width) < (run_lengths[indices] + sampling.length - 1)[:, None]
        )
        is_repeat[indices] = ~(is_mismatch & in_run).any(axis=1)
    return is_repeat
