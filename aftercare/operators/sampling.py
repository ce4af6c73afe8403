"""Exact-size random sampling of keys without a global sort."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright

from aftercare.functions.randomness import ticket
from aftercare.schema import SEED

BITS_PER_PASS = 10
SORTABLE_KEYS = 10_000


def build_exact_sample_filter(
    keys: DataFrame, key: str, size: Callable[[int], int], salt: str, seed: int = SEED
) -> Column:
    """Build a filter on the ``key`` column that matches exactly ``size(n)`` of the n distinct ``keys``.

    The keys with the lowest hashes are selected. Hashes are uniform, so a histogram of their leading
    bits narrows the search for the cutoff hash about 1000-fold per pass. The result is a simple
    comparison that applies to any table with the key column, so it needs no join and avoids skew.
    """
    key_hash = ticket(key, salt, seed)
    candidates = keys.select(key_hash.alias("ticket"))
    n_remaining = None
    for shift_bits in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        prefix = shiftright("ticket", shift_bits)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if n_remaining is None:
            n_keys = sum(count for _, count in histogram)
            n_remaining = size(n_keys)
            if not 0 < n_remaining < n_keys:
                return lit(n_remaining > 0)
        for bucket, count in histogram:
            if n_remaining <= count:
                break
            n_remaining -= count
        candidates = candidates.filter(prefix == bucket)
        if count <= SORTABLE_KEYS:
            break
    return key_hash <= candidates.orderBy("ticket").take(n_remaining)[-1].ticket


def make_percent_size_fn(percent: int) -> Callable[[int], int]:
    """Return a ``size`` function for ``build_exact_sample_filter`` that rounds up using exact integer arithmetic."""
    return lambda n_keys: -(-n_keys * percent // 100)
