"""Measure price reactions to news."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.dates import next_closing_day
from crestcast.functions.metrics import correlation
from crestcast.functions.sentiment import class_counts, sentiment_from_score
from crestcast.operators.headlines import filter_dated_headlines
from crestcast.operators.joins import salted_join
from crestcast.operators.news_flow import compute_daily_net_sentiment
from crestcast.operators.prices import DAY_KEY, by_date, trading_days
from crestcast.operators.ranking import compute_exact_medians
from crestcast.sources.workspace import checkpoint

EXCHANGE_ZONE = "America/New_York"
CLOSING_HOUR = 16

_NEGLIGIBLE_CORRELATION = 1e-9


def with_nearest_sessions(
    df: DataFrame, daily_highs: DataFrame, date_col: str
) -> DataFrame:
    """As-of join each row to its ticker's nearest sessions `before` (or on) and `after` its date.

    Both are structs of `price_date` and `high`, with no distance limit, or null if none exists.
    Only distinct dates are sorted together with the trading days. The input is then equi-joined
    to the result, with salting for skewed dates.
    """
    df = checkpoint(df)
    lookup_keys = (
        df.select("ticker", date_col).distinct().withColumn("asked", F.lit(True))
    )
    sessions = trading_days(daily_highs).select(
        "ticker",
        F.col("price_date").alias(date_col),
        F.lit(False).alias("asked"),
        F.struct("price_date", "high").alias("session"),
    )
    running_frame = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ascending_frame = running_frame.orderBy(date_col, "asked")
    descending_frame = running_frame.orderBy(F.desc(date_col), F.desc("asked"))
    nearest_session = F.last("session", ignorenulls=True)
    filled = sessions.unionByName(lookup_keys, allowMissingColumns=True).withColumns(
        {
            "before": nearest_session.over(ascending_frame),
            "after": nearest_session.over(descending_frame),
        }
    )
    session_lookup = filled.filter("asked").drop("asked", "session")
    return salted_join(df, session_lookup, ["ticker", date_col], "left")


def with_next_session(
    headlines: DataFrame,
    daily_highs: DataFrame,
    timezone: str = EXCHANGE_ZONE,
    closing_hour: int = CLOSING_HOUR,
) -> DataFrame:
    """Add the date and high of the first session that closes after each timestamped headline."""
    timestamped = headlines.filter(F.col("published_at").isNotNull())
    last_close_date = F.date_sub(
        next_closing_day(F.col("published_at"), timezone, closing_hour), 1
    )
    return with_nearest_sessions(
        timestamped.withColumn("closed", last_close_date), daily_highs, "closed"
    ).select(
        *headlines.columns,
        F.col("after.price_date").alias("session_date"),
        F.col("after.high").alias("session_high"),
    )


def compute_hit_rates(
    headlines: DataFrame, daily_highs: DataFrame, source_col: str = "publisher"
) -> DataFrame:
    """Compute how often each source's bullish or bearish `calls` matched the next price move.

    A null source is treated as an empty string.
    """
    dated_headlines = filter_dated_headlines(headlines).fillna("", [source_col])
    daily_counts = dated_headlines.groupBy(source_col, "ticker", "news_date").agg(
        *class_counts()
    )
    calls = F.col("bullish") + F.col("bearish")
    price_change = F.col("after.high") - F.col("before.high")
    hits = (
        F.when(price_change > 0, F.col("bullish"))
        .when(price_change < 0, F.col("bearish"))
        .otherwise(0)
    )
    with_sessions = with_nearest_sessions(
        daily_counts.filter(calls > 0), daily_highs, "news_date"
    )
    matched = with_sessions.filter(price_change.isNotNull())
    totals = matched.groupBy(source_col).agg(
        F.sum(calls).alias("calls"), F.sum(hits).alias("hits")
    )
    return totals.withColumn("hit_rate", F.col("hits") / F.col("calls"))


def compute_lagged_correlations(
    headlines: DataFrame,
    daily_highs: DataFrame,
    lags: Sequence[int] = range(6),
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each ticker's daily sentiment with the daily return of its high `lag_days` later."""
    daily_return = F.col("high") / F.lag("high").over(by_date()) - 1
    returns = (
        trading_days(daily_highs)
        .select(*DAY_KEY, daily_return.alias("move"))
        .dropna(subset="move")
    )
    with_lags = compute_daily_net_sentiment(headlines).withColumn(
        "lag_days", F.explode(F.lit(list(lags)))
    )
    lagged_sentiment = with_lags.select(
        "ticker",
        F.date_add("news_date", "lag_days").alias("price_date"),
        "lag_days",
        (F.col("net_label") / F.col("headlines")).alias("tone"),
    )
    raw_corr = correlation("tone", "move")
    thresholded_corr = F.when(
        F.abs(raw_corr) <= _NEGLIGIBLE_CORRELATION, 0.0
    ).otherwise(raw_corr)
    return (
        returns.join(lagged_sentiment, DAY_KEY)
        .groupBy("ticker", "lag_days")
        .agg(F.count("*").alias("pairs"), thresholded_corr.alias("correlation"))
        .filter(F.col("pairs") >= min_pairs)
    )


def run_event_study(
    headlines: DataFrame, daily_highs: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Compute the mean and exact median price path around trading days with news, by sentiment.

    A path covers the highs from `max_offset` trading days before the event to as many after,
    normalized by the high on the event day.
    """
    price_path = F.array(
        *(
            F.lead("high", offset).over(by_date())
            for offset in range(-max_offset, max_offset + 1)
        )
    )
    paths = trading_days(daily_highs).select(*DAY_KEY, "high", price_path.alias("path"))
    daily_sentiment = compute_daily_net_sentiment(headlines).select(
        "ticker",
        F.col("news_date").alias("price_date"),
        sentiment_from_score(F.col("net_label")).alias("tone"),
    )
    events = checkpoint(
        paths.join(daily_sentiment, DAY_KEY).select("tone", "high", "path")
    )
    exploded = events.select(
        "tone", "high", F.posexplode("path").alias("position", "then")
    )
    ratios = exploded.filter(F.col("then").isNotNull()).select(
        "tone",
        (F.col("position") - max_offset).alias("day_offset"),
        (F.col("then") / F.col("high")).alias("ratio"),
    )
    group_cols = ["tone", "day_offset"]
    means = ratios.groupBy(*group_cols).agg(
        F.count("*").alias("event_count"), F.avg("ratio").alias("mean_ratio")
    )
    medians = compute_exact_medians(ratios, group_cols, "ratio").withColumnRenamed(
        "median", "median_ratio"
    )
    return means.join(medians, group_cols)
