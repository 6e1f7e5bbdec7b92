"""Deterministic pseudo-random values derived from a seeded hash of a row's key.

Unlike `rand` and `randomSplit`, results are stable across task retries, row orders and cluster
sizes. Values from different namespaces are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def draw(namespace: str, seed: int, *key_cols: str) -> Column:
    """Hash the key columns to a pseudo-random 64-bit integer."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)


def hash_randint(
    bound: Column | int, namespace: str, seed: int, *key_cols: str
) -> Column:
    """Return a pseudo-random integer from 0 to `bound - 1`."""
    return F.pmod(draw(namespace, seed, *key_cols), F.lit(bound)).cast("int")


def hash_bernoulli(
    fraction: float, namespace: str, seed: int, *key_cols: str
) -> Column:
    """Return true for approximately `fraction` of all keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return hash_randint(_RESOLUTION, namespace, seed, *key_cols) < round(
        fraction * _RESOLUTION
    )
