"""MinHash signatures and a sequential Bayesian test that prunes candidate pairs before exact verification.

The test is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Two signatures match at each position with probability equal to the Jaccard
similarity of their sets. After each batch of hashes, a pair is pruned if its posterior probability of
meeting the threshold is too low. The remaining pairs are verified on their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from pulselake.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix64

BYTES_PER_HASH = 2
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. With the default bands, a pair at exactly 80% shares no band with probability 6e-5,
    and a pair at 85% with probability 3e-7. The Bayesian test only prunes pairs whose posterior probabilities
    of meeting the threshold sum to less than ``miss_probability``.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 6
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.bands < 64
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "percent must be 1 to 99, bands 1 to 63, and miss_probability between 0 and 1"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to keep a pair, keyed by the number of hashes compared after each batch.

        With a uniform prior, ``m`` matches in ``n`` hashes give the posterior Beta(m + 1, n - m + 1), whose mass
        above the threshold equals the probability of at most ``m`` successes in ``n + 1`` trials at the threshold.
        """
        batch_ends = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        threshold = self.percent / 100
        batch_miss_probability = self.miss_probability / len(batch_ends)

        def compute_min_matches(n: int) -> int:
            binomial_pmf = (
                comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(
                posterior < batch_miss_probability
                for posterior in accumulate(binomial_pmf)
            )

        return {n: compute_min_matches(n) for n in batch_ends}

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the word shingles of ``text``, lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is blank.
        """
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the shingle count and the MinHash signature (16 bits of the minimum hash per permutation)."""
        shingles = self.shingles(text)
        hashes = (
            np.fromiter(map(xxhash.xxh32_intdigest, shingles), np.uint32, len(shingles))
            | 1
        )
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None] * self._permutations
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return len(shingles), (min_hashes >> 1).astype("<u2").tobytes()

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert binary signatures to a matrix with one signature per row."""
        return flatten_bytes(signatures)[0].view("<u2").reshape(-1, self.hashes)

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each pair of rows. Each pair must share a band."""
        bands = signatures.view(f"V{self.band_hashes * BYTES_PER_HASH}")
        codes = (
            np.unique(bands, return_inverse=True)[1]
            .astype(np.int32)
            .reshape(bands.shape)
        )
        return (codes[pairs[:, 0]] == codes[pairs[:, 1]]).argmax(axis=1)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of rows that pass the sequential test. Pruned pairs skip the remaining batches."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs

    def merged_groups(
        self, texts: list[bytes], groups: list[int], pairs: np.ndarray
    ) -> list[int]:
        """Verify ``pairs`` by exact Jaccard similarity and merge matching ``groups`` under the smallest id.

        Pairs already in the same group are skipped.
        """
        shingle_ids: dict[bytes, int] = {}

        @cache
        def build_bitset(row: int) -> int:
            member_ids = [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in self.shingles(texts[row])
            ]
            is_member = np.zeros(len(shingle_ids), bool)
            is_member[member_ids] = True
            return int.from_bytes(
                np.packbits(is_member, bitorder="little").tobytes(), "little"
            )

        for left_row, right_row in pairs.tolist():
            if groups[left_row] != groups[right_row]:
                left_bits = build_bitset(left_row)
                right_bits = build_bitset(right_row)
                if (
                    100 * (left_bits & right_bits).bit_count()
                    >= self.percent * (left_bits | right_bits).bit_count()
                ):
                    min_group, max_group = sorted((groups[left_row], groups[right_row]))
                    groups = [
                        min_group if group == max_group else group for group in groups
                    ]
        return groups
