"""Find maximal-scoring segments in a score sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Segment = tuple[int, int, float]


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order as (start, exclusive end, sum), in linear time.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
    (1999). Each candidate stores the prefix sums at both ends and a pointer to the nearest earlier
    candidate with a lower starting sum, so no range is scanned twice.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0, np.cumsum(scores))
    candidates: list[tuple[int, int, float, float, int]] = []
    for i, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_idx = i, len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, back_pointer = candidates[
                prev_idx
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, i + 1, start_sum, end_sum, prev_idx))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    In n tokens, ``rate * n * exp(-decay * x)`` segments are expected to score at least
    ``floor + x`` by chance. The maximum follows a Gumbel distribution; see Karlin and Altschul,
    "Methods for Assessing the Statistical Significance of Molecular Sequence Features" (1990).
    """

    rate: float
    decay: float
    floor: float

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log of the E-value, the expected count of segments scoring this high."""
        return self.decay * (score - self.floor) - math.log(self.rate * n_tokens)

    def p_value(self, score: float, n_tokens: int) -> float:
        """Return the probability that at least one segment reaches ``score`` by chance."""
        return -math.expm1(-math.exp(-self.surprise(score, n_tokens)))


def fit_extreme_values(
    scores: Sequence[float], n_tokens: int, floor: float = 0
) -> ExtremeValueDistribution:
    """Fit the distribution to segment scores (all >= ``floor``) from ``n_tokens`` of background text.

    Ten pseudo-observations shrink the decay towards 1, its value for exact log-odds.
    """
    excess = math.fsum(score - floor for score in scores)
    rate = (len(scores) + 1) / (n_tokens + 1)
    decay = (len(scores) + 10) / (excess + 10)
    return ExtremeValueDistribution(rate, decay, floor)
