"""Deterministic train/test splitting and sharding of samples."""

import datetime as dt
import itertools
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.draws import draw, hash_randint, hash_bernoulli
from crestcast.operators.ranking import number_rows
from crestcast.operators.samples import SAMPLE_KEY, window_by_end_date
from crestcast.settings import DEFAULT_SCHEDULE, DEFAULT_SPEC, SEED, SampleSpec

TRAIN_FRACTION = 0.8


def side(samples: DataFrame, split_name: str) -> DataFrame:
    """Filter to rows whose `split` is `split_name`."""
    return samples.filter(F.col("split") == split_name)


def random_split(
    samples: DataFrame, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`: `train` with probability `share`, otherwise `test`.

    Adjacent windows overlap almost entirely, so errors measured on this split are optimistic.
    `measure_leakage` quantifies the leakage, and `time_split` avoids it.
    """
    is_train = hash_bernoulli(share, "split", seed, *SAMPLE_KEY)
    return samples.withColumn("split", F.when(is_train, "train").otherwise("test"))


def time_split(
    samples: DataFrame, share: float = TRAIN_FRACTION, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add `split` and `cutoff`, the earliest date by which `share` of all samples have ended.

    Samples ending after the cutoff are `test`. Of the others, those overlapping a test window are
    `gap` and the rest are `train`. Finding the cutoff triggers one scan of the samples.
    """
    cutoff = F.lit(_find_cutoff_date(samples, share)).cast("date")
    split = (
        F.when(F.col("end_date") > cutoff, "test")
        .when(F.col("end_date") <= F.date_sub(cutoff, spec.span), "train")
        .otherwise("gap")
    )
    return samples.withColumns({"split": split, "cutoff": cutoff})


def per_ticker_split(samples: DataFrame, share: float = TRAIN_FRACTION) -> DataFrame:
    """Add `split`: `train` for the earliest `share` of each ticker's samples, rounded up."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    unbounded_frame = window_by_end_date().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_index = F.row_number().over(window_by_end_date()).cast("bigint") - 1
    is_train = row_index * denominator < F.count("*").over(unbounded_frame) * numerator
    return samples.withColumn("split", F.when(is_train, "train").otherwise("test"))


def measure_leakage(
    split_samples: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count total and training windows covering each target date, and flag leaked test samples."""
    by_day_number = Window.partitionBy("ticker").orderBy("day_no")
    covering_frame = by_day_number.rangeBetween(spec.horizon, spec.span)
    with_counts = split_samples.withColumn("day_no", F.unix_date("end_date")).select(
        *split_samples.columns,
        F.count("*").over(covering_frame).alias("covering_windows"),
        F.count_if(F.col("split") == "train")
        .over(covering_frame)
        .alias("covering_train"),
    )
    return with_counts.withColumn(
        "leaked", (F.col("split") == "test") & (F.col("covering_train") > 0)
    )


def random_shards(
    samples: DataFrame, shards: int = DEFAULT_SCHEDULE.shards, seed: int = SEED
) -> DataFrame:
    """Add a random `shard_no`, producing roughly equal shards without a shuffle."""
    return samples.withColumn(
        "shard_no", hash_randint(shards, "shard", seed, *SAMPLE_KEY)
    )


def assign_shards_by_date(
    samples: DataFrame, shards: int = DEFAULT_SCHEDULE.shards
) -> DataFrame:
    """Assign `shard_no` round-robin by `end_date`, so no seed is needed."""
    return samples.withColumn(
        "shard_no", F.pmod(F.unix_date("end_date"), F.lit(shards))
    )


def with_shuffle_key(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `shuffle_key`, a sort key that puts the samples in pseudorandom order."""
    return samples.withColumn("shuffle_key", draw("shuffle", seed, *SAMPLE_KEY))


def even_shards(
    samples: DataFrame, shards: int = DEFAULT_SCHEDULE.shards, seed: int = SEED
) -> DataFrame:
    """Add a permutation index, `shuffled_no`, and shard by it so sizes differ by at most one row."""
    order_cols = ["shuffle_key", *SAMPLE_KEY]
    shuffled, row_count = number_rows(
        with_shuffle_key(samples, seed), order_cols, "shuffled_no"
    )
    base_size, num_larger_shards = divmod(row_count, shards)
    position = F.col("shuffled_no")
    shard_no = F.when(
        position < num_larger_shards * (base_size + 1), position / (base_size + 1)
    ).otherwise((position - num_larger_shards) / max(base_size, 1))
    return shuffled.drop("shuffle_key").withColumn("shard_no", shard_no.cast("int"))


def _find_cutoff_date(samples: DataFrame, share: float) -> dt.date | None:
    # Collects only one row per date to the driver, regardless of the number of tickers.
    daily_counts = sorted(samples.groupBy("end_date").count().collect())
    cumulative_counts = list(itertools.accumulate(row["count"] for row in daily_counts))
    candidate_dates = (
        row.end_date
        for row, count in zip(daily_counts, cumulative_counts, strict=True)
        if count >= Fraction(str(share)) * cumulative_counts[-1]
    )
    return next(candidate_dates, None)
