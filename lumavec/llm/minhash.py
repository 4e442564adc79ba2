"""Word shingling, b-bit MinHash signatures (Li and König, 2010) and exact Jaccard similarity checks."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from lumavec.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_binary_array,
)
from lumavec.llm.components import EdgePredicate
from lumavec.llm.hamming import SYMBOL_BITS, MultiIndex
from lumavec.llm.words import GOLDEN_GAMMA, hash_words, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``, where a shingle is ``shingle_words`` consecutive words. A signature stores ``bits``
    bits for each of ``permutations`` minimum hashes. The search radius is the smallest Hamming
    distance that a pair exactly at the threshold exceeds with probability at most
    ``miss_probability``. The false negative rate drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 128
    bits: int = 12
    chunk_errors: int = 1
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.bits <= SYMBOL_BITS
            or self.shingle_words < 1
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], 1 to {SYMBOL_BITS} bits and a word per shingle"
            )

    def index(self) -> MultiIndex:
        trials = self.permutations
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(trials, n) * p_mismatch**n * (1 - p_mismatch) ** (trials - n)
            for n in range(trials, 0, -1)
        )
        radius = sum(tail_prob > self.miss_probability for tail_prob in accumulate(pmf))
        return MultiIndex(trials, radius, self.chunk_errors)

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
        word_hashes, word_offsets = hash_words(texts)
        word_counts = np.diff(word_offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a text shorter than the shingle size still produces one shingle.
        starts = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        rolling_hashes = padded[: starts[-1]].copy()
        for shift in range(1, self.shingle_words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        sizes = np.maximum(word_counts - padding, word_counts > 0)
        shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], lengths_to_offsets(
            run_sums(is_first, offsets, np.int64)
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return the shingle count, shingle set digest and MinHash signature of each text."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]

        seeds = np.arange(
            1, self.permutations + 1, dtype=np.uint64
        ) * GOLDEN_GAMMA + np.uint64(self.seed)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((len(sizes), self.permutations), np.uint64)
        min_hashes[sizes > 0] = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in mix64(seeds).astype(np.uint32) | 1
            ],
            axis=1,
        )
        symbols = (mix64(min_hashes) >> (64 - self.bits)).astype("<u2")
        return [
            sizes,
            pa.array(digests, pa.binary()),
            to_binary_array(symbols, np.arange(len(sizes) + 1)),
        ]

    def comparer(self, texts: pa.ChunkedArray) -> EdgePredicate:
        """Return a predicate that tests exact Jaccard similarity against the threshold, using integer arithmetic."""
        shingles, offsets = self.shingle_sets(texts)
        encoded_sets = np.split(
            pa.array(shingles).dictionary_encode().indices.to_numpy(), offsets[1:-1]
        )
        sizes = np.diff(offsets)
        in_query = np.zeros(len(shingles), bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            candidate_shingles = np.concatenate(
                [np.empty(0, np.intp), *(encoded_sets[i] for i in candidates.tolist())]
            )
            in_query[encoded_sets[query]] = True
            intersection = run_sums(
                in_query[candidate_shingles],
                lengths_to_offsets(sizes[candidates]),
                np.int64,
            )
            in_query[encoded_sets[query]] = False
            return denominator * intersection >= numerator * (
                sizes[query] + sizes[candidates] - intersection
            )

        return is_similar
