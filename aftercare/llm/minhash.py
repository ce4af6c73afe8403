"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercare.llm.batches import sizes_to_offsets, concat_ranges, sorted_distinct
from aftercare.llm.text import GOLDEN_RATIO_64, Words, mix_bits, window_hashes

# An LSH band is four 16-bit values, so a signature can also be viewed as one 64-bit key per band.
VALUES_PER_BAND = 4
BAND_BYTES = 8
VALUES_PER_BATCH = 32


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches two texts if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    ``miss_probability`` bounds both sources of false negatives: the probability that a pair at the threshold
    shares no band, and the posterior probability that a pruned pair is a match, summed over all batches.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent < 100
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"{self} is out of range")

    @cached_property
    def n_values(self) -> int:
        """The signature length: enough bands to meet ``miss_probability``, rounded up to whole batches."""
        n_bands = log(self.miss_probability) / log1p(
            -((self.percent / 100) ** VALUES_PER_BAND)
        )
        return ceil(n_bands * VALUES_PER_BAND / VALUES_PER_BATCH) * VALUES_PER_BATCH

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching signature values a pair needs after each batch to avoid being pruned.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass above
        the threshold t is the probability of at most m successes in n + 1 trials of probability t.
        """
        prefix_lengths = range(VALUES_PER_BATCH, self.n_values + 1, VALUES_PER_BATCH)
        t = self.percent / 100

        def binomial_pmf(n: int, m: int) -> float:
            return exp(
                lgamma(n + 1)
                - lgamma(m + 1)
                - lgamma(n - m + 1)
                + m * log(t)
                + (n - m) * log1p(-t)
            )

        posteriors = [
            accumulate([binomial_pmf(n + 1, m) for m in range(n + 1)])
            for n in prefix_lengths
        ]
        return [
            sum(mass < self.miss_probability / len(prefix_lengths) for mass in masses)
            for masses in posteriors
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle,
        or none if it has no words.
        """
        words = Words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        text_starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded_hashes[concat_ranges(words.counts, text_starts)] = words.hashes()
        n_shingles = np.maximum(words.counts - padding, words.counts > 0)
        shingles = window_hashes(padded_hashes, self.shingle_words)[
            concat_ranges(n_shingles, text_starts)
        ]
        return [
            sorted_distinct(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(n_shingles))
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the low 16 bits of each set's minimum under ``n_values`` permutations, or zeros for an empty set."""
        sizes = np.array(list(map(len, sets)))
        elements = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        multipliers = (
            mix_bits(
                np.arange(1, self.n_values + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((len(sets), self.n_values), np.uint16)
        signatures[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return signatures

    def credible(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass the set size filter and every batch of Bayesian pruning."""
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        candidates = np.flatnonzero(100 * min_sizes >= self.percent * max_sizes)
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.least_matches)), self.least_matches
        ):
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def is_link(self, n_shared, n_left, n_right):
        """Check whether the exact Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)
