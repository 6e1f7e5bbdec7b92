"""Transform raw price rows into a daily series of highs per ticker.

*Daily highs* are the common format for price operators: one row per reported `ticker` and
`price_date`, with a null `high` if no valid value was reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crestcast.functions.arrays import evaluate_once
from crestcast.functions.parsing import finite_or_null, strict_date, ticker_of
from crestcast.session import get_shuffle_partitions

DAY_KEY = ["ticker", "price_date"]


def by_date() -> WindowSpec:
    """Return a window spec partitioned by `ticker` and ordered by `price_date`."""
    return Window.partitionBy("ticker").orderBy("price_date")


def parse_prices(raw_prices: DataFrame) -> DataFrame:
    """Parse `ticker` from `file_path` and `price_date` from `trade_date` (null if invalid)."""
    return raw_prices.select(
        "*",
        ticker_of(F.col("file_path")).alias("ticker"),
        evaluate_once(strict_date(F.col("trade_date"))).alias("price_date"),
    )


def aggregate_daily_highs(prices: DataFrame) -> DataFrame:
    """Return the maximum finite `high_price` per ticker and valid date."""
    dated_prices = prices.filter(F.col("price_date").isNotNull())
    return dated_prices.groupBy(*DAY_KEY).agg(
        F.max(finite_or_null(F.col("high_price"))).alias("high")
    )


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Adjust `high_price` for later splits and dividends using the close's adjustment factor."""
    high, adj_close, close = map(
        _positive_or_null, ("high_price", "adj_close", "close_price")
    )
    return prices.withColumn("high_price", high * adj_close / close)


def detect_stock_splits(prices: DataFrame, min_ratio: float = 1.25) -> DataFrame:
    """Return the first day after each stock split, with the `ratio` of new to old shares.

    A split appears as a step change in close / adjusted close. The change must persist for two
    days on either side to rule out a single bad row; dividends stay below `min_ratio`.
    """
    factor = _positive_or_null("close_price") / _positive_or_null("adj_close")
    valid_prices = prices.withColumn("factor", factor).dropna(
        subset=["price_date", "factor"]
    )
    daily_factors = valid_prices.groupBy(*DAY_KEY).agg(F.max("factor").alias("factor"))
    lag_2, lag_1, current, lead_1 = (
        F.lead("factor", offset).over(by_date()) for offset in range(-2, 2)
    )
    ratios = daily_factors.select(
        *DAY_KEY, (lag_1 / current).alias("ratio"), (lag_2 / lead_1).alias("held")
    )
    ratio = F.col("ratio")
    sustained_ratio = F.col("held")
    is_split = (ratio >= min_ratio) & (sustained_ratio >= min_ratio)
    is_reverse_split = (ratio <= 1 / min_ratio) & (sustained_ratio <= 1 / min_ratio)
    return ratios.filter(is_split | is_reverse_split).drop("held")


def trading_days(daily_highs: DataFrame) -> DataFrame:
    """Filter to days with a positive high."""
    return daily_highs.filter(F.col("high") > 0)


def get_date_bounds(daily_highs: DataFrame) -> DataFrame:
    """Return `first_date` and `last_date` for each ticker with a non-null `price_date`."""
    dated_highs = daily_highs.dropna(subset="price_date")
    return dated_highs.groupBy("ticker").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )


def build_date_range_filter(df: DataFrame, margin_days: int = 0) -> Column:
    """Build a pushdown predicate for the `price_date` range of `df`, padded by `margin_days`."""
    start = F.date_sub(F.min("price_date"), margin_days)
    end = F.date_add(F.max("price_date"), margin_days)
    epoch_days = df.agg(F.unix_date(start), F.unix_date(end)).first()
    return F.col("price_date").between(
        *(F.date_from_unix_date(F.lit(day)) for day in epoch_days)
    )


def build_calendar(daily_highs: DataFrame) -> DataFrame:
    """Build a date spine from each ticker's first `price_date` to its last."""
    dates = F.explode(F.sequence("first_date", "last_date"))
    return get_date_bounds(daily_highs).select("ticker", dates.alias("price_date"))


def fill_calendar(
    daily_highs: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Add a row of nulls for each missing date between a ticker's first and last.

    Each row is exploded to cover the missing dates before it, limited to the last `lookback_days`
    if given. This avoids a calendar join and keeps the result partitioned by ticker for downstream
    window functions.
    """
    days_since_previous = F.datediff("price_date", F.lag("price_date").over(by_date()))
    missing_days = F.least(
        F.coalesce(days_since_previous - 1, F.lit(0)), F.lit(lookback_days)
    )
    partitioned = repartition_by_ticker(daily_highs).withColumn("missing", missing_days)
    exploded = partitioned.withColumn(
        "offset", F.explode(F.sequence(-F.col("missing"), F.lit(0)))
    )
    value_cols = [name for name in daily_highs.columns if name not in DAY_KEY]
    return exploded.select(
        "ticker",
        F.date_add("price_date", "offset").alias("price_date"),
        *(F.when(F.col("offset") == 0, F.col(name)).alias(name) for name in value_cols),
    )


def zero_fill(daily_highs: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Apply `fill_calendar` and replace null highs with 0."""
    return fill_calendar(daily_highs, lookback_days).fillna(0.0, ["high"])


def forward_fill(daily_highs: DataFrame) -> DataFrame:
    """Forward-fill positive highs over all calendar days, adding `quoted_on` and `stale_days`."""
    quote = F.when(
        F.col("high") > 0, F.struct("high", F.col("price_date").alias("quoted_on"))
    )
    running_frame = by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = fill_calendar(daily_highs).withColumn(
        "quote", F.last(quote, ignorenulls=True).over(running_frame)
    )
    stale_days = F.datediff("price_date", "quote.quoted_on").alias("stale_days")
    return filled.select(*DAY_KEY, "quote.high", "quote.quoted_on", stale_days)


def gaps(daily_highs: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of at least `min_days` days with a missing or zero high, and the adjacent highs.

    Gaps are derived from consecutive quotes, so the calendar is never materialized. The first and
    last day of a series are retained even without a quote, to bound leading and trailing gaps.
    """
    price_date = F.col("price_date")
    high = F.nullif(F.col("high"), F.lit(0.0))
    is_boundary = (
        F.lag(price_date).over(by_date()).isNull()
        | F.lead(price_date).over(by_date()).isNull()
    )
    flagged = daily_highs.select(
        *DAY_KEY, high.alias("high"), is_boundary.alias("at_edge")
    )
    has_quote = F.col("high").isNotNull()
    candidate_end = F.date_sub(price_date, has_quote.cast("int"))
    is_first = F.lag(price_date).over(by_date()).isNull()
    candidate_gaps = flagged.filter(has_quote | F.col("at_edge")).select(
        "ticker",
        F.date_add(price_date, has_quote.cast("int")).alias("gap_start"),
        F.coalesce(
            F.lead(candidate_end).over(by_date()), F.when(is_first, candidate_end)
        ).alias("gap_end"),
        F.col("high").alias("high_before"),
        F.lead("high").over(by_date()).alias("high_after"),
    )
    return (
        candidate_gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= max(min_days, 1))
        .select(
            "ticker", "gap_start", "gap_end", "gap_days", "high_before", "high_after"
        )
    )


def compute_rolling_stats(
    daily_highs: DataFrame, spans: Sequence[int] = (7, 31, 91)
) -> DataFrame:
    """Compute the trailing count, mean, max and variance per trading day and calendar-day span."""
    by_day_number = Window.partitionBy("ticker").orderBy("day_no")

    def build_span_stats(span_days: int) -> Column:
        frame = by_day_number.rangeBetween(1 - span_days, Window.currentRow)
        return F.struct(
            F.lit(span_days).alias("span_days"),
            F.count("high").over(frame).alias("trading_days"),
            F.avg("high").over(frame).alias("mean_high"),
            F.max("high").over(frame).alias("max_high"),
            F.var_samp("high").over(frame).alias("variance"),
        )

    sessions = repartition_by_ticker(trading_days(daily_highs)).withColumn(
        "day_no", F.unix_date("price_date")
    )
    stats = sessions.select(
        *DAY_KEY, F.array(*map(build_span_stats, spans)).alias("stats")
    )
    return stats.select(*DAY_KEY, F.inline("stats"))


def repartition_by_ticker(df: DataFrame) -> DataFrame:
    """Repartition by ticker across all shuffle partitions, for compute-heavy work on small data."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "ticker")


def _positive_or_null(price: str) -> Column:
    return F.when(finite_or_null(F.col(price)) > 0, F.col(price))
