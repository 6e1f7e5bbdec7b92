"""Distributed ranking, row numbering and medians that never load a large group into one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.sources.tables import create_small_df
from crestcast.sources.workspace import checkpoint

# Buckets per unit of log(value) for each median refinement pass. Each pass sees at most a few
# million buckets per group, and the final bucket holds at most that many distinct doubles.
_MEDIAN_RESOLUTIONS = (2.0**10, 2.0**30)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def number_rows(
    df: DataFrame, order_cols: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a global zero-based row index and return the DataFrame with its row count.

    `order_cols` must have no ties. Rows are range-partitioned and numbered within each partition.
    Only one count per partition is collected to compute the partition offsets.
    """
    position_cols = {
        "range_no": F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_cols).withColumns(position_cols))
    by_partition = sorted_df.groupBy("range_no")
    partition_stats = sorted(
        by_partition.agg(
            F.min(index_col).alias("base"), F.count("*").alias("size")
        ).collect()
    )
    start_indices = [0, *itertools.accumulate(stats.size for stats in partition_stats)]
    offsets = create_small_df(
        df.sparkSession,
        [
            (stats.range_no, start_indices[i] - stats.base)
            for i, stats in enumerate(partition_stats)
        ],
        "range_no int, shift bigint",
    )
    joined = sorted_df.join(F.broadcast(offsets), "range_no")
    return (
        joined.select(
            *df.columns, (F.col(index_col) + F.col("shift")).alias(index_col)
        ),
        start_indices[-1],
    )


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return the approximate percentile and exact `samples` count per group and `pct`.

    Each estimate is an input value at most `samples / accuracy` ranks from the true percentile.
    """
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], accuracy
    )
    aggregated = df.groupBy(*group_cols).agg(
        F.count("*").alias("samples"), estimates.alias("estimates")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
        "pct", value_col
    )
    return aggregated.select(*group_cols, "samples", pairs).select(
        *group_cols, "pct", "samples", value_col
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of positive values for a small number of groups of any size.

    Spark's `median` holds a whole group in memory. This instead locates the two middle values with
    progressively finer histograms, broadcasting two buckets per group between passes.
    The input is scanned three times, so materialize it first.
    """
    coarse, fine = (
        F.floor(F.log(value_col) * resolution) for resolution in _MEDIAN_RESOLUTIONS
    )
    levels = {"coarse": coarse, "fine": fine, "exact": F.col(value_col)}
    bucketed = df.select(
        *group_cols, *(level.alias(name) for name, level in levels.items())
    )

    group_size = F.sum("count").over(Window.partitionBy(*group_cols))
    middle_ranks = F.array(
        F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    )
    counts = (
        bucketed.groupBy(*group_cols, "coarse").count().withColumn("size", group_size)
    )
    counts = counts.select("*", F.posexplode(middle_ranks).alias("side", "rank"))
    for parent_level, child_level in itertools.pairwise(levels):
        target_buckets = F.broadcast(
            _find_bucket_at_rank(counts, group_cols, parent_level)
        )
        candidates = bucketed.join(target_buckets, [*group_cols, parent_level])
        counts = candidates.groupBy(*group_cols, "side", "rank", child_level).count()
    middle_values = _find_bucket_at_rank(counts, group_cols, "exact")
    return middle_values.groupBy(*group_cols).agg(F.avg("exact").alias("median"))


def _find_bucket_at_rank(
    counts: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return the bucket containing each side's `rank`, with the rank relative to that bucket."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "side").orderBy(bucket_col)
    )
    relative_ranks = counts.withColumn(
        "rank", F.col("rank") - (cumulative_count - F.col("count"))
    )
    target_buckets = relative_ranks.filter(F.col("rank").between(1, F.col("count")))
    return target_buckets.select(*group_cols, "side", "rank", bucket_col)
