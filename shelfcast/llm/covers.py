"""Difference covers: small sets of residues modulo a period, into which any two positions can be shifted by a common offset."""

from dataclasses import dataclass

import numpy as np

# Perfect difference sets by period: each nonzero difference arises from exactly one pair of residues.
_DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


@dataclass(frozen=True)
class DifferenceCover:
    period: int
    residues: tuple[int, ...]

    @classmethod
    def within(cls, max_period: int) -> "DifferenceCover":
        """Return the sparsest known cover whose period is at most `max_period`."""
        period = max(
            period for period in _DIFFERENCE_COVERS if period <= max(max_period, 1)
        )
        return cls(period, _DIFFERENCE_COVERS[period])

    @property
    def density(self) -> float:
        return len(self.residues) / self.period

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]

    def positions(self, num_periods: int) -> np.ndarray:
        """Return the covered positions in the first `num_periods` periods, in ascending order."""
        return (np.arange(num_periods)[:, None] * self.period + self.residues).ravel()

    def index(self, covered_positions: np.ndarray) -> np.ndarray:
        """Return the index of each covered position in the output of `positions`."""
        period_indices, residues = np.divmod(covered_positions, self.period)
        return (
            period_indices * len(self.residues)
            + np.searchsorted(self.residues, np.arange(self.period))[residues]
        )

    def shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of positions, return an offset smaller than the period that moves both into the cover."""
        residues = np.array(self.residues)
        residue_by_difference = np.zeros(self.period, np.int64)
        residue_by_difference[(residues - residues[:, None]) % self.period] = residues[
            :, None
        ]
        return (
            residue_by_difference[(right - left) % self.period] - left
        ) % self.period
