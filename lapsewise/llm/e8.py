"""The E8 lattice: closest points and their neighbours."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled so that all entries are whole numbers.

    They are the vectors with two entries of plus or minus one, and those with
    eight halves and an even number of minus signs.
    """
    pairs = [np.eye(8)[i] * a * 2 + np.eye(8)[j] * b * 2 for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [signs for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array([*pairs, *halves], np.int64)


def _closest_even(x: np.ndarray) -> np.ndarray:
    """The closest whole-number points with an even sum."""
    whole = np.rint(x)
    gap = x - whole
    worst = np.argmax(np.abs(gap), axis=1)
    rows = np.arange(len(x))
    step = np.where(gap[rows, worst] >= 0, 1.0, -1.0)
    whole[rows, worst] += np.where(whole.sum(axis=1) % 2 != 0, step, 0.0)
    return whole


def closest(x: np.ndarray) -> np.ndarray:
    """The closest lattice point of each row of eight numbers, doubled."""
    plain, shifted = _closest_even(x), _closest_even(x - 0.5) + 0.5
    nearer = ((x - plain) ** 2).sum(axis=1) <= ((x - shifted) ** 2).sum(axis=1)
    return np.rint(np.where(nearer[:, None], plain, shifted) * 2).astype(np.int64)
