"""Deterministic pseudo-random numbers derived only from the input value, so they are identical across tasks."""

import numpy as np

from shelfcast.functions.matrices import register_pickle_by_value

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_random_values(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return one row per seed, containing its first `count` SplitMix64 outputs."""
    return mix64(
        seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


register_pickle_by_value(__name__)
