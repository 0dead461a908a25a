"""SetSketch (Ertl, 2021): a mergeable sketch whose registers are locality-sensitive like MinHash values.

Each element draws an exponentially distributed value for each register. A register stores the minimum over all
elements as a quantized negative logarithm in ``BASE``, so the sketch of a union is the maximum of the sketches.
"""

import numpy as np

from sensorframe.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids

N_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16 bits cover sets of any practical size and accidental register collisions are rare.
BASE = 1.001
RATE = 20.0

_LOG_BASE = np.log(BASE)


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit hashes. An empty set yields zeros.

    To avoid sampling every register, each element generates increasing points with exponential spacings and assigns
    each to a random register. It stops once past the set's largest minimum, as later points cannot update a register.
    """
    minima = np.full((len(sizes), N_REGISTERS), np.inf)
    set_ids = segment_ids(sizes).astype(np.int64)
    last_points = np.zeros(len(elements))
    n_draws = 1.0
    while len(elements):
        states = (
            elements
            + np.arange(1, int(n_draws) + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        random_bits = mix64(states)
        spacings = -np.log(((random_bits >> 12).view(np.int64) + 0.5) / 2**52) / (
            RATE * N_REGISTERS
        )
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0)
        register_indices = set_ids * N_REGISTERS + (
            random_bits.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = states[-1, active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_draws = n_draws * 1.3
    return np.clip(
        np.floor(1 - np.log(minima) / _LOG_BASE), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches pairwise, returning the sketch of each union."""
    return np.maximum(first, second)


class JointLikelihood:
    """The likelihood of the Jaccard similarities of pairs of non-empty sets, given their sketches and sizes.

    Uses the counts of greater, smaller and equal registers, which are more informative than the equal count alone.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)
        self._less = np.count_nonzero(first < second, axis=1)
        self._share = first_sizes / (first_sizes + second_sizes)
        self._highest = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        """Evaluate each pair's log-likelihood at the given similarity."""
        p_greater = _prob_greater_register(self._share - (1 - self._share) * similarity)
        p_less = _prob_greater_register(1 - self._share - self._share * similarity)
        n_equal = N_REGISTERS - self._greater - self._less
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity, found by bisection since the log-likelihood is concave."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(12):
            mid, delta = (low + high) / 2, (high - low) / 64
            is_increasing = self.log_at(mid + delta) > self.log_at(mid - delta)
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2

    def may_reach(self, threshold: float, n_sigmas: float = 5.0) -> np.ndarray:
        """Return False for pairs where a likelihood-ratio test rules out a similarity of at least ``threshold``."""
        estimate = self.estimate()
        deviance = 2 * (
            self.log_at(estimate) - self.log_at(np.minimum(threshold, self._highest))
        )
        return (self._highest >= threshold) & (
            (estimate >= threshold) | (deviance <= n_sigmas**2)
        )


def _prob_greater_register(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union unique to it."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / _LOG_BASE, 1e-300
    )
