"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from pagelake.llm.arrays import sizes_to_bounds


class _Candidate(NamedTuple):
    first: int
    end: int
    # Prefix sums at the start and end of the segment.
    low: int
    high: int
    # Stack index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a (start, end, total score) row per maximal segment in each list of integer scores.

    The maximal segments are a list's highest-scoring segment and, recursively, those to its left
    and right. They are found in a single pass using Ruzzo and Tompa, "A Linear Time Algorithm for
    Finding All Maximal Scoring Subsequences" (ISMB 1999). The loop visits only the positive scores.
    """
    prefix_sums = sizes_to_bounds(scores)
    positive_indices = np.flatnonzero(scores > 0)
    positive_steps = np.c_[
        positive_indices,
        prefix_sums[positive_indices],
        prefix_sums[positive_indices + 1],
    ].tolist()
    segments = []
    for start, stop in pairwise(
        np.unique(np.searchsorted(positive_indices, bounds)).tolist()
    ):
        stack: list[_Candidate] = []
        for first, low, high in positive_steps[start:stop]:
            end, prev_index = first + 1, len(stack) - 1
            while prev_index >= 0 and (
                stack[prev_index].low >= low or stack[prev_index].high < high
            ):
                previous = stack[prev_index]
                if previous.low < low:
                    first, low = previous.first, previous.low
                    del stack[prev_index:]
                prev_index = previous.lower
            stack.append(_Candidate(first, end, low, high, prev_index))
        segments += [
            (segment.first, segment.end, segment.high - segment.low)
            for segment in stack
        ]
    return np.array(segments, np.int64).reshape(-1, 3)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of maximal segment scores.

    A sequence of length ``n`` is expected to have ``density * n * exp(-decay * s)`` segments
    scoring above ``s``, so the maximum score follows a Gumbel distribution. See Karlin and
    Altschul, PNAS 87 (1990).
    """

    density: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, total_length: int) -> Self:
        """Fit the distribution to the maximal segment scores of background (no-signal) sequences.

        A pseudo-count of one segment is added so that, with no observations, the decay is 1: the
        theoretical value for true log-odds.
        """
        count = len(scores) + 1
        return cls(
            density=count / (total_length + 1), decay=count / (float(scores.sum()) + 1)
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each score, given its sequence length."""
        log_expected = np.log(self.density * lengths) - self.decay * scores
        # In the far tail, approximate the p-value by the expected count, whose log cannot underflow.
        exact_surprisal = -np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return np.where(log_expected < -30, -log_expected, exact_surprisal)
