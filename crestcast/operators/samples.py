"""Build samples by combining price windows with their ticker's recent news.

A sample's news is the oldest ten headlines dated on the end date of its own window or of the five
preceding windows. No window ends the day before a non-trading day, so Friday and Saturday headlines
are excluded from all samples; use `with_recent_news` to include them.

Downstream readers depend on the column names `stock_highs_30d`, `target_price_7d` and `news_*_5d`.
`SampleSpec` defines their actual contents: by default, 31 highs and the next day's high.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crestcast.operators.headlines import (
    NEWS_DAY_KEY,
    collect_daily_items,
    filter_dated_headlines,
)
from crestcast.operators.prices import DAY_KEY, by_date, repartition_by_ticker
from crestcast.operators.windows import build_labelled_windows
from crestcast.settings import DEFAULT_SPEC, SampleSpec

SAMPLE_KEY = ["ticker", "end_date"]

# Sentinel for the high on the forecast date. Reported highs are always finite.
_PLACEHOLDER_TARGET = float("inf")


def window_by_end_date() -> WindowSpec:
    """Return a window spec partitioned by `ticker` and ordered by `end_date`."""
    return Window.partitionBy("ticker").orderBy("end_date")


def attach_news(
    windows: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build samples by attaching news to precomputed windows, such as those read from storage."""
    return _to_samples(_with_day_items(windows, headlines, spec), spec)


def build_samples(
    daily_highs: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the same samples as `attach_news` directly from daily highs.

    Each day's news is joined to the target date of the window ending that day, while rows are still
    narrow. The wide window rows are built after the last shuffle, so they never cross the network.
    """
    news = collect_daily_items(headlines, spec.news_items).select(
        "ticker", F.date_add("news_date", spec.horizon).alias("price_date"), "items"
    )
    return _to_samples(
        build_labelled_windows(daily_highs.join(news, DAY_KEY, "left"), spec), spec
    )


def build_latest_samples(
    daily_highs: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build an unlabelled sample ending on the latest date of each ticker with enough history.

    Reuses the training sample logic to prevent training-serving skew.
    """
    next_date = F.lead("price_date").over(by_date())
    by_date_desc = Window.partitionBy("ticker").orderBy(F.desc("price_date"))
    remaining_targets = F.count_if(F.col("high") != 0).over(by_date_desc)
    helper_cols = {"next_date": next_date, "targets_left": remaining_targets}
    annotated = repartition_by_ticker(daily_highs).withColumns(helper_cols)

    # Keep only the dates covered by the latest few windows, plus the last reported date before them.
    recent_date = F.when(
        F.col("targets_left") <= spec.news_windows, F.col("price_date")
    )
    lookback_start = F.date_sub(
        F.min(recent_date).over(Window.partitionBy("ticker")), spec.span
    )
    is_last = F.col("next_date").isNull()
    recent_highs = annotated.withColumn(
        "needed", is_last | (F.col("next_date") > lookback_start)
    ).filter("needed")

    observed_row = F.struct("price_date", "high")
    forecast_row = F.struct(
        F.date_add("price_date", spec.horizon).alias("price_date"),
        F.lit(_PLACEHOLDER_TARGET).alias("high"),
    )
    rows = F.when(is_last, F.array(observed_row, forecast_row)).otherwise(
        F.array(observed_row)
    )
    samples = build_samples(
        recent_highs.select("ticker", F.inline(rows)), headlines, spec
    )
    latest_samples = samples.filter(F.col("target_price_7d") == _PLACEHOLDER_TARGET)
    return latest_samples.withColumn("target_price_7d", F.lit(None).cast("double"))


def with_recent_news(
    windows: DataFrame,
    headlines: DataFrame,
    days: int = 5,
    count: int = DEFAULT_SPEC.news_items,
) -> DataFrame:
    """Add news from each window's last `days` calendar days, including non-trading days.

    The `headlines` column holds the total; `labels` and `scores` list the latest `count` items,
    newest first. Headlines are scanned twice, so materialize them if the classifier is expensive.
    """
    latest_items = collect_daily_items(headlines, count, oldest=False)
    daily_counts = filter_dated_headlines(headlines).groupBy(*NEWS_DAY_KEY).count()
    news = latest_items.unionByName(daily_counts, allowMissingColumns=True)
    combined = windows.withColumn("is_window", F.lit(True)).unionByName(
        news.withColumnRenamed("news_date", "end_date"), allowMissingColumns=True
    )
    lookback_frame = (
        Window.partitionBy("ticker").orderBy(F.desc("day_no")).rangeBetween(0, days - 1)
    )
    aggregated = combined.withColumn("day_no", F.unix_date("end_date")).withColumns(
        {
            "headlines": F.coalesce(F.sum("count").over(lookback_frame), F.lit(0)),
            "items": F.slice(
                F.flatten(F.collect_list("items").over(lookback_frame)), 1, count
            ),
        }
    )
    array_cols = F.col("items.label").alias("labels"), F.col("items.score").alias(
        "scores"
    )
    return aggregated.filter("is_window").select(
        *windows.columns, "headlines", *array_cols
    )


def _with_day_items(
    windows: DataFrame, headlines: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add `items`: the oldest news items on each window's end date, or null if there are none.

    Windows and daily news are unioned and sorted per ticker instead of joined, so the single
    shuffle of the wide window rows is reused by the frame over the preceding windows.
    """
    news = collect_daily_items(headlines, spec.news_items).withColumnRenamed(
        "news_date", "end_date"
    )
    same_day_frame = window_by_end_date().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    combined = windows.unionByName(news, allowMissingColumns=True)
    with_items = combined.withColumn(
        "items", F.last("items", ignorenulls=True).over(same_day_frame)
    )
    return with_items.filter(F.col("start_date").isNotNull())


def _to_samples(windows: DataFrame, spec: SampleSpec) -> DataFrame:
    lookback_frame = window_by_end_date().rowsBetween(
        1 - spec.news_windows, Window.currentRow
    )
    oldest_items = F.slice(F.flatten("trailing"), 1, spec.news_items)
    return windows.withColumn(
        "trailing", F.collect_list("items").over(lookback_frame)
    ).select(
        "ticker",
        "start_date",
        "end_date",
        F.col("highs").alias("stock_highs_30d"),
        F.col("target").alias("target_price_7d"),
        F.col("variance").alias("stock_var"),
        oldest_items["label"].alias("news_sentiment_5d"),
        oldest_items["score"].alias("news_confidence_5d"),
    )
