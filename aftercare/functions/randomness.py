"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task that is retried
after an executor is lost produces exactly the same values.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from aftercare.functions.cells import as_column
from aftercare.schema import SEED

_DOUBLE_BITS = 53
# The two multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def ticket(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash a bigint key to a pseudo-random 64-bit integer. Different salts give independent values.

    For a fixed seed, XXH64 is a permutation of the 64-bit integers, so distinct keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), as_column(key).cast("bigint"))


def seeded_uniform(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a deterministic, uniformly distributed double in [0, 1) for each key."""
    return shiftrightunsigned(ticket(key, salt, seed), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mix, to a uint64 array. For use inside tasks."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
