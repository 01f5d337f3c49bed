"""b-bit MinHash signatures of word shingles, with multi-index hashing for Hamming search.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.llm.tokens import (
    NON_WHITESPACE,
    GOLDEN_RATIO_64,
    Tokens,
    hash_to_buckets,
    mix64,
)

SYMBOL_DTYPE = np.dtype("<u2")
# Maximum probability that a pair at the similarity threshold falls outside the search radius.
MAX_MISS_RATE = 1e-6


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``size``
    words yields a single shingle, and a text with no words yields an empty set.
    """
    words = Tokens.split(texts, NON_WHITESPACE)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size - 1), 0)
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    hashes, word_counts = mix64(hashes), np.diff(words.bounds)
    starts = words.bounds[:-1] + (size - 1) * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - size + 1, word_counts > 0)
    return [
        _distinct(hashes[a:b])
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index over signatures of ``n_symbols`` MinHash values, each ``bits`` bits wide.

    Signatures are split into equal chunks. By the pigeonhole principle, two signatures that
    differ in at most :attr:`radius` symbols have a chunk with at most ``chunk_errors``
    mismatches. Each chunk is indexed once per combination of that many masked symbols, so every
    such pair shares a key.
    """

    n_symbols: int = 120
    chunk_symbols: int = 6
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self):
        if (
            self.n_symbols % self.chunk_symbols
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "chunks must divide the signature and be longer than their errors"
            )
        if not 1 <= self.bits <= 8 * SYMBOL_DTYPE.itemsize:
            raise ValueError(f"bits must lie between 1 and 16, not {self.bits}")

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = MAX_MISS_RATE
    ) -> HammingIndex:
        """Return the index with the longest (most selective) chunks that meets ``miss_rate``."""
        index = cls()
        for chunk_size in range(index.n_symbols, index.chunk_errors, -1):
            if index.n_symbols % chunk_size == 0:
                candidate = replace(index, chunk_symbols=chunk_size)
                if candidate.miss_rate(similarity) <= miss_rate:
                    return candidate
        raise ValueError(
            f"signatures of {index.n_symbols} cannot find similarity {similarity}"
        )

    @property
    def radius(self) -> int:
        return self.n_symbols // self.chunk_symbols * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds the radius."""
        p = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.n_symbols
        return sum(
            comb(n, d) * p**d * (1 - p) ** (n - d)
            for d in range(self.radius + 1, n + 1)
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set. The row for an empty set is undefined."""
        values = np.concatenate([*sets, np.zeros(1, np.uint64)]).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets)])
        multipliers = mix64(np.arange(1, self.n_symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        minhashes = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers | 1], 1
        )
        return hash_to_buckets(minhashes[:-1], self.bits).astype(SYMBOL_DTYPE)

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``node``'s binary ``signature`` into one row per index ``key``."""
        width = self.chunk_symbols * SYMBOL_DTYPE.itemsize
        starts = list(range(1, self.n_symbols * SYMBOL_DTYPE.itemsize, width))
        masks = list(
            combinations(range(1, width, SYMBOL_DTYPE.itemsize), self.chunk_errors)
        )
        keys = []
        for mask_id, masked_positions in enumerate(masks):
            chunk = F.col("chunk")
            for position in masked_positions:
                chunk = F.overlay(chunk, F.lit(bytes(SYMBOL_DTYPE.itemsize)), position)
            keys.append(F.xxhash64("start", F.lit(mask_id), chunk))
        return (
            signatures.select(
                "node", "signature", F.explode(F.lit(starts)).alias("start")
            )
            .withColumn("chunk", F.substring("signature", F.col("start"), width))
            .select("node", F.explode(F.array(*keys)).alias("key"))
        )

    def is_near(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` rows within the Hamming radius of ``signature``."""
        return np.count_nonzero(candidates != signature, axis=1) <= self.radius
