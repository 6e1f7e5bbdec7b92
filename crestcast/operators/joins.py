"""Joins for large tables with skewed keys.

Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows are
mostly duplicates. These joins salt such keys explicitly. The salt is derived from the partition
ID, which also distributes exact duplicates and is deterministic across task retries.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.session import get_shuffle_partitions
from crestcast.settings import SEED
from crestcast.sources.tables import create_small_df

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEY_MIN_ROWS = 10_000
SAMPLE_FRACTION = 0.01

_BYTES_PER_ROW = 32
_ROWS_PER_SALT = 1_000
# Any key beyond this limit holds less than an eighth of an average task's rows.
_HOT_KEYS_PER_PARTITION = 8


def make_ticker_filter(
    tickers: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a batch or streaming DataFrame to the given tickers."""
    return make_value_filter(tickers, "ticker", max_broadcast_bytes)


def make_value_filter(
    values: DataFrame, column: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins to `values` on `column`. Their size is estimated once."""
    lookup_df = values.select(column)
    lookup_bytes = (
        lookup_df.agg(F.sum(F.octet_length(column) + _BYTES_PER_ROW)).first()[0] or 0
    )
    return lambda df: broadcast_or_salted_join(
        df, lookup_df, [column], "left_semi", lookup_bytes, max_broadcast_bytes
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    lookup_bytes: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if `lookup_bytes` is within the threshold, otherwise a salted join."""
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df.hint("merge"), join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key of `df` according to its size.

    Only the `lookup_df` rows for hot keys are replicated. Detecting them costs an extra scan of
    `df`, unless the caller provides a cheaper `sample_df` with about `SAMPLE_FRACTION` of its rows.
    Hot keys cannot be detected in a stream, so all its keys are salted across all partitions.
    """
    if df.isStreaming:
        num_salts = F.lit(get_shuffle_partitions(df.sparkSession))
        df, lookup_df = (
            side.withColumn("_salts", num_salts) for side in (df, lookup_df)
        )
    else:
        hot_key_salts = _compute_hot_key_salts(
            sample_df or df.select(*join_keys).sample(SAMPLE_FRACTION, SEED), join_keys
        )
        if not hot_key_salts:
            return df.join(lookup_df, list(join_keys), how)
        salt_counts = create_small_df(
            df.sparkSession, hot_key_salts, "_hot_key bigint, _salts int"
        )
        df, lookup_df = (
            _with_salt_counts(side, join_keys, salt_counts) for side in (df, lookup_df)
        )
    salted = df.withColumn("_salt", F.spark_partition_id() % F.col("_salts"))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    joined = salted.drop("_salts").join(
        replicated.drop("_salts"), [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")


def _compute_hot_key_salts(
    sample_df: DataFrame, join_keys: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the hash and salt count of each hot key, limited to a few keys per partition."""
    num_partitions = get_shuffle_partitions(sample_df.sparkSession)
    key_sizes = sample_df.groupBy(F.xxhash64(*join_keys)).agg(
        (F.count("*") / SAMPLE_FRACTION).alias("size")
    )
    hot_keys = key_sizes.filter(F.col("size") >= HOT_KEY_MIN_ROWS).orderBy(
        F.desc("size")
    )
    top_keys = hot_keys.take(_HOT_KEYS_PER_PARTITION * num_partitions)
    return [
        (key_hash, min(num_partitions, math.ceil(size / _ROWS_PER_SALT)))
        for key_hash, size in top_keys
    ]


def _with_salt_counts(
    df: DataFrame, join_keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    joined = df.join(
        F.broadcast(salt_counts), F.xxhash64(*join_keys) == F.col("_hot_key"), "left"
    )
    return joined.drop("_hot_key").fillna(1, ["_salts"])
