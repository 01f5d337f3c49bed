"""Deterministic hash-based sampling.

Each random value is a hash of a seed and the row's keys, so it is independent of row order,
partitioning, task retries and the other rows in the dataset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
HASH_BITS = 32


def random_sort_key(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom sort key: the MD5 hex digest of ``seed:key:key...``."""
    return F.md5(F.concat_ws(":", F.lit(seed), *keys))


def is_sampled(fraction: float, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a predicate that is true for approximately ``fraction`` of all keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return _hash_to_int(keys, seed) < math.ceil(fraction * 2**HASH_BITS)


def assign_fold(n_folds: int, *keys: Column | str, seed: int = SEED) -> Column:
    """Assign each key a uniformly distributed fold index in ``[0, n_folds)``."""
    return F.shiftright(_hash_to_int(keys, seed) * n_folds, HASH_BITS).cast("int")


def _hash_to_int(keys: tuple[Column | str, ...], seed: int) -> Column:
    hex_prefix = F.substring(random_sort_key(*keys, seed=seed), 1, HASH_BITS // 4)
    return F.conv(hex_prefix, 16, 10).cast("bigint")
