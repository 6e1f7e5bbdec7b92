"""Data quality reports on input defects and their impact on the samples.

Each report pre-aggregates to the finest grain it needs. Joins then run on counts instead of raw
rows, so a ticker or publisher that dominates a feed does not cause task skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.parsing import finite_or_null, strict_timestamp
from crestcast.operators import prices
from crestcast.operators.headlines import (
    NEWS_DAY_KEY,
    filter_dated_headlines,
    flag_watched,
    select_watched_stories,
    with_news_date,
    with_published_at,
)
from crestcast.settings import DEFAULT_SPEC, SampleSpec


def audit_news_feeds(news: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count data quality issues per feed and publisher.

    Covers missing headlines, invalid timestamps, unwatched tickers and duplicates. A null publisher
    is treated as an empty string. Rows are duplicates if they match on all columns but `row_index`.
    """
    source_key = ["feed", "publisher"]
    filled_news = news.fillna("", ["publisher"])
    distinct_rows = filled_news.groupBy(
        *source_key, "ticker", "headline", "url", "published"
    ).count()
    parsed_news = distinct_rows.withColumn(
        "published_at", strict_timestamp(F.col("published"))
    )
    per_ticker = parsed_news.groupBy(*source_key, "ticker").agg(
        F.sum("count").alias("row_count"),
        _sum_where(F.isnull("headline"), "count").alias("no_headline"),
        _sum_where(F.isnull("published_at"), "count").alias("bad_time"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.min("published_at").alias("first_time"),
        F.max("published_at").alias("last_time"),
    )
    return (
        flag_watched(per_ticker, watchlist)
        .groupBy(*source_key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "no_headline", "bad_time")
            ),
            _sum_where(~F.col("watched"), "row_count").alias("unwatched"),
            F.sum("repeats").alias("repeats"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def audit_price_files(parsed_prices: DataFrame) -> DataFrame:
    """Report each price file's date range, invalid dates, duplicate dates and invalid highs.

    A high is implausible if it is not positive or is below the same row's open, low or close.
    """
    high = finite_or_null(F.col("high_price"))
    other_prices = [
        finite_or_null(F.col(name))
        for name in ("open_price", "low_price", "close_price")
    ]
    daily_counts = parsed_prices.groupBy("file_path", "ticker", "price_date").agg(
        F.count("*").alias("rows"),
        F.count_if(high.isNull()).alias("missing"),
        F.count_if((high <= 0) | (high < F.greatest(*other_prices))).alias(
            "implausible"
        ),
    )
    has_date = F.col("price_date").isNotNull()
    return daily_counts.groupBy("file_path", "ticker").agg(
        F.sum("rows").alias("row_count"),
        _sum_where(~has_date, "rows").alias("bad_dates"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        (_sum_where(has_date, "rows") - F.count("price_date")).alias("repeated_dates"),
        F.sum("missing").alias("missing_highs"),
        F.sum("implausible").alias("implausible_highs"),
    )


def compute_ticker_coverage(
    daily_prices: DataFrame, news: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Report watchlist membership, price count and headline count for each ticker in any input.

    `headlines_in_range` counts the headlines within the date range of the ticker's price series.
    """
    daily_counts = (
        with_news_date(with_published_at(news)).groupBy(*NEWS_DAY_KEY).count()
    )
    in_range = F.col("news_date").between(F.col("first_date"), F.col("last_date"))
    sources = [
        watchlist.select("ticker", F.lit(True).alias("listed")),
        daily_prices.select("ticker", "high"),
        daily_counts.join(prices.get_date_bounds(daily_prices), "ticker", "left"),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return (
        combined.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            (F.count("listed") > 0).alias("watched"),
            F.count_if(F.col("high") > 0).alias("trading_days"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("headlines"),
            _sum_where(in_range, "count").alias("headlines_in_range"),
        )
    )


def audit_headline_usage(
    stories: DataFrame, windows: DataFrame, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each ticker's headlines by outcome: `no_time`, `no_window`, `used` or `capped`.

    Samples keep their oldest items, so a day's headlines are truncated least in the last sample
    that includes that day. It is the oldest day in that sample, unless the series ends first, in
    which case it shares the final sample with earlier days. Daily counts therefore determine every
    outcome without building any samples.
    """
    daily_counts = with_news_date(stories).groupBy(*NEWS_DAY_KEY).count()
    window_days = windows.select("ticker", F.col("end_date").alias("news_date"))
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("news_date"))
    ranked_days = window_days.withColumn("from_end", F.row_number().over(newest_first))
    daily_usage = daily_counts.join(ranked_days, NEWS_DAY_KEY, "left")

    in_final_sample = F.col("from_end") <= spec.news_windows
    oldest_first = Window.partitionBy("ticker").orderBy("news_date")
    preceding_window = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    prior_count = F.coalesce(
        F.sum(F.when(in_final_sample, F.col("count"))).over(preceding_window), F.lit(0)
    )
    daily_usage = daily_usage.withColumn(
        "used", F.least("count", F.greatest(spec.news_items - prior_count, F.lit(0)))
    )

    has_time = F.col("news_date").isNotNull()
    has_window = F.col("from_end").isNotNull()
    return daily_usage.groupBy("ticker").agg(
        F.sum("count").alias("headlines"),
        _sum_where(~has_time, "count").alias("no_time"),
        _sum_where(has_time & ~has_window, "count").alias("no_window"),
        _sum_where(has_window, "used").alias("used"),
        (_sum_where(has_window, "count") - _sum_where(has_window, "used")).alias(
            "capped"
        ),
    )


def overlap(
    news: DataFrame,
    watchlist: DataFrame,
    feeds: tuple[str, str] = ("analyst", "partner"),
) -> DataFrame:
    """Count the stories unique to each of two feeds and common to both, per watched ticker.

    Stories are deduplicated by ticker, date and exact headline.
    """
    selected_news = news.filter(
        F.col("headline").isNotNull() & F.col("feed").isin(*feeds)
    )
    dated_news = filter_dated_headlines(
        select_watched_stories(selected_news, watchlist, keep=["feed"])
    )
    stories = dated_news.groupBy(*NEWS_DAY_KEY, "headline").agg(
        F.bool_or(F.col("feed") == feeds[0]).alias("in_first"),
        F.bool_or(F.col("feed") == feeds[1]).alias("in_second"),
    )
    shared_count = F.count_if(F.col("in_first") & F.col("in_second"))
    return stories.groupBy("ticker").agg(
        F.count_if(~F.col("in_second")).alias(f"{feeds[0]}_only"),
        F.count_if(~F.col("in_first")).alias(f"{feeds[1]}_only"),
        shared_count.alias("in_both"),
        (shared_count / F.count("*")).alias("overlap"),
    )


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))
