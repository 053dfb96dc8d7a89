"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The factors L D L' of ``matrix - shift`` have as many positive pivots as the
matrix has eigenvalues above the shift.  Such counts close in on each leading
eigenvalue until it is alone in its interval; Rayleigh quotient iteration then
finds it with cubic convergence, and counts beside the result certify its
number.
"""

from __future__ import annotations

import numpy as np

#: Least ratio of a single pivot to the largest other entry (Bunch and Parlett).
SINGLE_PIVOT = (1 + 17**0.5) / 8
#: Eigenvalues closer than this, relative to the matrix, count as one cluster.
CLUSTER = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` lie above ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        beside = np.abs(rest)
        diagonal = beside.diagonal().copy()
        np.fill_diagonal(beside, 0)
        i, j = np.unravel_index(beside.argmax(), beside.shape)
        single = diagonal.argmax()
        if max(diagonal[single], beside[i, j]) == 0:
            break
        if diagonal[single] >= SINGLE_PIVOT * beside[i, j]:
            pivots = [single]
            above += int(rest[single, single] > 0)
        else:
            # the determinant of this block is negative: one eigenvalue on either side
            pivots = [i, j]
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        across = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(
            rest[np.ix_(pivots, pivots)], across.T)
    return above


class Slices:
    """Counts made so far, which narrow the interval of every eigenvalue."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        reach = float(np.abs(matrix).sum(axis=1).max())
        self.narrow = CLUSTER * reach
        # no eigenvalue is larger than the largest sum of a row
        self.counts = {-2 * reach: len(matrix), 2 * reach: 0}

    def count(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_above(self.matrix, shift)
        return self.counts[shift]

    def interval(self, number: int) -> tuple[float, float]:
        """Where the eigenvalue with this number (from 0, the largest) is known to lie."""
        return (max(s for s, n in self.counts.items() if n > number),
                min(s for s, n in self.counts.items() if n <= number))

    def halve(self, number: int) -> None:
        self.count(sum(self.interval(number)) / 2)

    def isolate(self, number: int) -> tuple[float, float]:
        """An interval with no other eigenvalue, or one too narrow to part a cluster."""
        while True:
            low, high = self.interval(number)
            if high - low <= self.narrow or self.counts[low] - self.counts[high] == 1:
                return low, high
            self.halve(number)


def iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``."""
    nudge = np.finfo(float).eps * float(np.abs(matrix).max())

    def step(vector: np.ndarray, shift: float) -> np.ndarray:
        try:
            turned = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return step(vector, shift + nudge)
        turned /= np.abs(turned).max()
        for other in found:
            turned = turned - (other @ turned) * other
        return turned / np.linalg.norm(turned)

    vector = np.random.default_rng(0).normal(size=len(matrix))
    for _ in range(2):
        vector = step(vector, shift)
    best, error = vector, np.inf
    while True:
        value = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - value * vector))
        if not left < error / 2:
            return float(best @ matrix @ best), best
        best, error = vector, left
        vector = step(vector, value)


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    At most ``most`` of them; a matrix of lower rank has fewer.
    """
    values: list[float] = []
    vectors: list[np.ndarray] = []
    slices = Slices(matrix)
    for number in range(min(most, slices.count(slices.narrow))):
        while True:
            low, high = slices.isolate(number)
            near = [v for v, e in zip(vectors, values) if e - high <= slices.narrow]
            value, vector = iterate(matrix, (low + high) / 2, near)
            # counts on both sides certify the number; else the iteration left its interval
            if (slices.count(value - slices.narrow) > number >= slices.count(value + slices.narrow)
                    or high - low <= slices.narrow):
                break
            slices.halve(number)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))
