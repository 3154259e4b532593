"""Maximal-scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Minimum score for a segment to count: a likelihood ratio of about 20 in favor of the alternative.
MIN_SEGMENT_SCORE = 3.0


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int  # Index of the nearest earlier candidate with a lower `total_before`, or -1.


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right.
    Uses the linear-time scan of Ruzzo and Tompa, "A linear time algorithm for finding all
    maximal scoring subsequences" (ISMB 1999), visiting only the positive scores.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = prefix_sums.item(i)
        total_after = prefix_sums.item(i + 1)
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.total_before < total_before:
                if prev.total_after >= total_after:
                    break
                start = prev.start
                total_before = prev.total_before
                del candidates[prev_index:]
            prev_index = prev.lower
        candidates.append(
            _Candidate(start, i + 1, total_before, total_after, prev_index)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores (Karlin and Altschul, PNAS 1990 and 1993).

    Segments above `MIN_SEGMENT_SCORE` occur at `rate` per position, and their count falls
    exponentially with score at rate `decay`. A sequence's maximum score then follows a Gumbel
    distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_segments: float, total_score: float, n_positions: float
    ) -> "ExtremeValues":
        """Estimate `rate` and `decay` from background segments above `MIN_SEGMENT_SCORE`.

        A pseudocount of one segment, with the decay of true log-odds, keeps the estimate defined.
        """
        excess_score = total_score - n_segments * MIN_SEGMENT_SCORE
        return cls(
            (n_segments + 1) / (n_positions + 1_000),
            (n_segments + 1) / (excess_score + 1),
        )

    def surprise(self, score: float, n_positions: int) -> float:
        """Return the negative log E-value of `score` in a sequence of length `n_positions`."""
        return self.decay * (score - MIN_SEGMENT_SCORE) - math.log(
            self.rate * n_positions
        )

    def evidence(self, scores: Iterable[float], n_positions: int) -> float:
        """Return the sum statistic of segments with an E-value below 1, or 0 if there are none."""
        normalized_scores = [
            value
            for score in scores
            if (value := self.surprise(score, n_positions)) > 0
        ]
        return sum(normalized_scores) + math.lgamma(len(normalized_scores) + 1)
