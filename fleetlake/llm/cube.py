"""Balanced sampling of the units in one cell using the cube method (Deville and Tillé, 2004).

The inclusion probabilities form a point in the unit cube. The flight phase moves it by a random
walk, fixing each coordinate once it reaches 0 or 1. Steps stay in the null space of two balancing
constraints: the expected number of units and their expected total size. Every step has mean zero,
so each unit's inclusion probability is preserved.
"""

from __future__ import annotations

from itertools import product

import numpy as np

NUM_CONSTRAINTS = 2
TOLERANCE = 1e-9
MAX_FLIGHT_PHASES = 8
# Maximum relative error in total size after landing. Larger errors retry the flight phase.
SOFT_LANDING = 0.001


def fly(
    probabilities: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, rounding all but at most two probabilities to 0 or 1.

    Both expected totals are preserved. Large units are decided first, so any that remain are small.
    """
    result = probabilities.copy()
    undecided = np.argsort(-sizes, kind="stable")
    while True:
        current_probs = result[undecided]
        is_fractional = np.abs(current_probs - 0.5) < 0.5 - TOLERANCE
        result[undecided[~is_fractional]] = current_probs[~is_fractional].round()
        undecided = undecided[is_fractional]
        current_probs = current_probs[is_fractional]
        if len(undecided) <= NUM_CONSTRAINTS:
            return result
        direction = _null_direction(current_probs, sizes[undecided])
        rate_to_one = direction / (1 - current_probs)
        rate_to_zero = direction / current_probs
        max_forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        max_backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        step = (
            max_forward
            if random.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        result[undecided] = current_probs + step * direction


def land(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the landing phase, rounding the remaining probabilities to minimize total size error."""
    undecided = np.flatnonzero(probabilities % 1)
    candidates = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    deltas = candidates - probabilities[undecided]
    best_idx = np.lexsort(
        (np.abs(deltas.sum(axis=1)), np.abs(deltas @ sizes[undecided]))
    )[0]
    result = probabilities.copy()
    result[undecided] = candidates[best_idx]
    return result


def fly_and_land(
    probabilities: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Draw a sample by running both phases, retrying if the total size error exceeds the tolerance.

    Retries occur when the flight phase leaves a large unit undecided, which is common only with few
    units of highly skewed sizes. Retrying slightly biases the inclusion probabilities in exchange
    for a total closer to the target.
    """
    samples_by_error = {}
    for _ in range(MAX_FLIGHT_PHASES):
        sample = land(fly(probabilities, sizes, random), sizes)
        samples_by_error[abs((sample - probabilities) @ sizes)] = sample
        if min(samples_by_error) <= SOFT_LANDING * (probabilities @ sizes):
            break
    return samples_by_error[min(samples_by_error)]


def _null_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project an increase in the largest unit's probability onto the constraints' null space.

    Other units compensate in proportion to their variance, so those near 0 or 1 change little.
    """
    if sizes[1] == sizes[-1]:
        # Probability mass can only move between the equally sized units.
        direction = np.zeros(len(sizes))
        direction[-2:] = (1, -1)
        return direction
    weights = probabilities * (1 - probabilities)
    weights /= weights.sum()
    centered_sizes = sizes - weights @ sizes
    direction = -weights * (
        1 + centered_sizes * (centered_sizes[0] / (weights @ centered_sizes**2))
    )
    direction[0] += 1
    return direction
