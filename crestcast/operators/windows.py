"""Sliding windows over daily highs, each labelled with a future high."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestcast.operators import prices
from crestcast.operators.prices import DAY_KEY, by_date
from crestcast.settings import DEFAULT_SPEC, SampleSpec


def build_labelled_windows(
    daily_highs: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the calendar windows whose target date has a non-zero high.

    Non-trading days count as zeros in `highs` and `variance`, and no window ends the day before
    one. Extra columns in `daily_highs` are passed through with their values on the target date.
    """
    # Targets are always reported dates, so only the days shortly before them need filling. A long
    # trading halt or a mistyped year therefore adds no work.
    return _build_sliding_windows(
        prices.zero_fill(daily_highs, spec.span), spec
    ).filter(F.col("target") != 0)


def build_calendar_windows(
    daily_highs: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build one window starting on each day of the zero-filled series.

    Near the end of a series, `highs` is truncated and `target` is null.
    """
    return _build_sliding_windows(prices.zero_fill(daily_highs), spec)


def window_keys(daily_highs: DataFrame, spec: SampleSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the `ticker` and `end_date` of each labelled window without building the windows."""
    days_since_start = F.datediff(
        "price_date", F.min("price_date").over(Window.partitionBy("ticker"))
    )
    targets = daily_highs.withColumn("age", days_since_start).filter(
        (F.col("age") >= spec.span) & (F.col("high") != 0)
    )
    return targets.select(
        "ticker", F.date_sub("price_date", spec.horizon).alias("end_date")
    )


def build_trading_windows(
    daily_highs: DataFrame, length: int = DEFAULT_SPEC.length
) -> DataFrame:
    """Build windows of `length` consecutive trading days, with the next trading day as target."""
    frame = by_date().rowsBetween(Window.currentRow, length - 1)
    windows = prices.repartition_by_ticker(prices.trading_days(daily_highs)).select(
        "ticker",
        F.col("price_date").alias("start_date"),
        F.lead("price_date", length - 1).over(by_date()).alias("end_date"),
        F.collect_list("high").over(frame).alias("highs"),
        F.var_samp("high").over(frame).alias("variance"),
        F.lead("price_date", length).over(by_date()).alias("target_date"),
        F.lead("high", length).over(by_date()).alias("target"),
    )
    return windows.filter(F.col("target_date").isNotNull())


def _build_sliding_windows(filled_highs: DataFrame, spec: SampleSpec) -> DataFrame:
    frame = by_date().rowsBetween(Window.currentRow, spec.length - 1)
    extra_cols = [
        name for name in filled_highs.columns if name not in (*DAY_KEY, "high")
    ]
    return filled_highs.select(
        "ticker",
        F.col("price_date").alias("start_date"),
        F.date_add("price_date", spec.length - 1).alias("end_date"),
        F.collect_list("high").over(frame).alias("highs"),
        F.var_samp("high").over(frame).alias("variance"),
        F.lead("high", spec.span).over(by_date()).alias("target"),
        *(F.lead(name, spec.span).over(by_date()).alias(name) for name in extra_cols),
    )
