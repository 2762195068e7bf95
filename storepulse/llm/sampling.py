"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
For each element and sample, the method needs ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``,
which must be consistent across sets. Three independent parts of the element's hash index into tables
of precomputed random values, which is much faster than generating them each time.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from storepulse.llm.words import combine_hashes, mix64

TABLE_BITS = 12
ELEMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class WeightedSampler:
    """A weighted MinHash sampler with precomputed random values for ``bands`` equal-sized LSH bands."""

    bands: int
    r: np.ndarray
    log_c: np.ndarray
    beta: np.ndarray

    @classmethod
    def draw(cls, num_bands: int, rows_per_band: int, seed: int = 0) -> Self:
        """Create a sampler that produces ``num_bands * rows_per_band`` samples."""
        rng = np.random.default_rng(seed)
        shape = (1 << TABLE_BITS, num_bands * rows_per_band)
        tables = (
            rng.gamma(2, size=shape),
            np.log(rng.gamma(2, size=shape)),
            rng.random(shape),
        )
        return cls(num_bands, *(table.astype(np.float32) for table in tables))

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted MinHash signature of a set of 64-bit ``elements`` with positive ``weights``.

        Each sample is the (element, ``t``) pair that minimizes ``ln a``. Since ``ln a`` depends only
        on that pair, its bit pattern is used to represent the sample.
        """
        hashes = mix64(elements)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        table_rows = [
            (hashes >> part * TABLE_BITS).view(np.int64) & len(self.r) - 1
            for part in range(3)
        ]
        min_log_a = np.full(self.r.shape[1], np.inf, np.float32)
        for start in range(0, len(elements), ELEMENTS_PER_BATCH):
            batch = slice(start, start + ELEMENTS_PER_BATCH)
            r, log_c, beta = (
                table.take(rows[batch], 0)
                for table, rows in zip((self.r, self.log_c, self.beta), table_rows)
            )
            t = np.floor(log_weights[batch] / r + beta)
            min_log_a = np.minimum(min_log_a, (log_c - r * (t - beta + 1)).min(axis=0))
        return min_log_a.view(np.uint32)

    def buckets(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket id per band of the set's signature."""
        signature = self.samples(elements, weights).reshape(-1, self.bands)
        return combine_hashes(
            [np.arange(self.bands, dtype=np.uint64), *signature]
        ).view(np.int64)
