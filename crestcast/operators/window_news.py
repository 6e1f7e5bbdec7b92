"""Retrieve all news for each window, before truncation to the per-sample limit.

News is aggregated per ticker and date, then joined to the few windows that use that date. This
distributes each ticker's dates and windows across all tasks, even for heavily skewed tickers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.sentiment import confidence
from crestcast.operators.headlines import (
    NEWS_DAY_KEY,
    run_length_encode_daily,
    filter_dated_headlines,
    run_length_decode,
)
from crestcast.operators.joins import salted_join
from crestcast.operators.ranking import number_rows
from crestcast.operators.samples import SAMPLE_KEY, window_by_end_date
from crestcast.operators.windows import window_keys
from crestcast.settings import DEFAULT_SPEC, SampleSpec
from crestcast.sources.workspace import checkpoint

_ITEM_COLUMNS = ["published_at", "sentiment_label", "confidence", "headline"]


def explode_news_days(windows: DataFrame, spec: SampleSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per window key and `news_date` in that window's news lookback."""
    lookback_frame = window_by_end_date().rowsBetween(
        1 - spec.news_windows, Window.currentRow
    )
    with_dates = windows.select(
        *SAMPLE_KEY, F.collect_list("end_date").over(lookback_frame).alias("days")
    )
    return with_dates.select(*SAMPLE_KEY, F.explode("days").alias("news_date"))


def get_latest_news_days(
    daily_highs: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the `explode_news_days` rows for the window ending on each ticker's latest date."""
    latest_keys = daily_highs.groupBy("ticker").agg(
        F.max("price_date").alias("end_date")
    )
    return explode_news_days(
        window_keys(daily_highs, spec).union(latest_keys), spec
    ).join(latest_keys, SAMPLE_KEY, "semi")


def with_day_lists(windows: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add ordered `labels` and `scores` arrays for all news on each window's end date."""
    daily_runs = run_length_encode_daily(headlines).select(
        "ticker", F.col("news_date").alias("end_date"), "runs"
    )
    array_cols = [
        F.coalesce(run_length_decode(F.col("runs"), field), F.array()).alias(
            f"{field}s"
        )
        for field in ("label", "score")
    ]
    return windows.join(daily_runs, SAMPLE_KEY, "left").select(
        *windows.columns, *array_cols
    )


def collect_trailing_labels(
    windows: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Collect `labels` per window: one array for each news date with headlines, oldest first."""
    joined = explode_news_days(windows, spec).join(
        run_length_encode_daily(headlines), NEWS_DAY_KEY, "left"
    )
    day_struct = F.when(F.col("runs").isNotNull(), F.struct("news_date", "runs"))
    aggregated = joined.groupBy(*SAMPLE_KEY).agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )
    labels = F.transform("days", lambda day: run_length_decode(day.runs, "label"))
    return aggregated.select(*SAMPLE_KEY, labels.alias("labels"))


def number_window_headlines(
    windows: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per window and associated headline, with its `item_no` and `kept` flag.

    Headlines are numbered by one global sort, which splits high-volume dates across partitions.
    Each date's offset within a window is derived from counts alone, so no task has to hold an
    entire date or window.
    """
    items = filter_dated_headlines(headlines).withColumn(
        "confidence", confidence(F.col("sentiment_score"))
    )
    with_row_ids = items.select(
        *NEWS_DAY_KEY, *_ITEM_COLUMNS, F.monotonically_increasing_id().alias("row")
    )
    numbered, _ = number_rows(
        checkpoint(with_row_ids), ["ticker", *_ITEM_COLUMNS, "row"], "place"
    )

    item_count = F.count("*").alias("size")
    first_index = F.min("place").alias("first")
    daily_stats = numbered.groupBy(*NEWS_DAY_KEY).agg(item_count, first_index)
    window_days = explode_news_days(windows, spec).join(daily_stats, NEWS_DAY_KEY)
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*SAMPLE_KEY).orderBy("news_date")
    )
    offsets = window_days.withColumn(
        "shift", cumulative_count - F.col("size") - F.col("first") + 1
    )
    item_no = F.col("place") + F.col("shift")
    return salted_join(numbered, offsets, NEWS_DAY_KEY, "inner").select(
        *SAMPLE_KEY,
        item_no.alias("item_no"),
        "published_at",
        "headline",
        "sentiment_label",
        "confidence",
        (item_no <= spec.news_items).alias("kept"),
    )
