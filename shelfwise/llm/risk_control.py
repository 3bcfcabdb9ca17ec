"""Threshold calibration with error rate guarantees ("Learn then Test"; Angelopoulos et al.)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BISECTION_STEPS = 50


def binomial_upper_bound(errors: int, trials: int, delta: float) -> float:
    """Return the exact (Clopper-Pearson) error rate upper bound at confidence ``1 - delta``."""
    if errors >= trials:
        return 1.0
    counts = np.arange(errors + 1)
    log_binom_coeffs = np.append(
        0.0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = errors / trials, 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        pmf = np.exp(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if pmf.sum() > delta else (low, rate)
    return high


def find_last_certified(
    error_counts: Sequence[int], trials: int, risk: float, delta: float
) -> int | None:
    """Use fixed-sequence testing to certify settings whose error rate is at most ``risk``.

    ``error_counts`` has one count per setting, measured on the same trials, most conservative
    setting first. Stopping at the first failure keeps the family-wise error rate within ``delta``,
    however many settings are tested. Returns the index of the last one that passed, or ``None``.
    """
    last_certified = None
    for index, error_count in enumerate(error_counts):
        if binomial_upper_bound(error_count, trials, delta) > risk:
            break
        last_certified = index
    return last_certified
