"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity: the sum of the
element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from slopewise.llm.batches import splitmix64

_ELEMENTS_PER_STEP = 256


class WeightedMinHashSampler:
    """Draws ``bands * samples_per_band`` samples from a weighted set and hashes each LSH band."""

    def __init__(self, bands: int, samples_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._bands = bands
        # An element's random values are its hash times these odd factors, so they are consistent across sets.
        self._factors = (
            rng.integers(
                1 << 32, size=(5, 1, bands * samples_per_band), dtype=np.uint32
            )
            | 1
        )
        self._salts = rng.integers(
            1 << 63, size=bands * samples_per_band, dtype=np.uint64
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantized weight for each sample. Weights must be positive."""
        columns = np.arange(len(self._salts))
        min_log_a = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.uint64)
        hashes = splitmix64(elements)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            chunk = slice(start, start + _ELEMENTS_PER_STEP)
            uniform = (
                (hashes[chunk, None].astype(np.uint32) | 1) * self._factors
            ).astype(np.float32)
            uniform *= np.float32((1 - 2**-23) / 2**32)
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(log_weights[chunk, None] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            rows = log_a.argmin(axis=0)
            is_lower = log_a[rows, columns] < min_log_a
            min_log_a[is_lower] = log_a[rows, columns][is_lower]
            signature[is_lower] = (
                hashes[chunk][rows] + t[rows, columns].astype(np.int64).view(np.uint64)
            )[is_lower]
        return splitmix64(signature ^ self._salts)

    def band_hashes(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per band. Hashes of different bands are independent."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
