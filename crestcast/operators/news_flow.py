"""Aggregations of news volume, ticker coverage and sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.functions.dates import year_month
from crestcast.functions.sentiment import CLASSES, POLARITY, class_counts
from crestcast.operators.headlines import (
    NEWS_DAY_KEY,
    filter_dated_headlines,
    flag_watched,
    with_published_at,
)
from crestcast.operators.prices import DAY_KEY
from crestcast.settings import DEFAULT_SPEC

# 2^14 registers in a HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14

# After this many half-lives, a headline's weight is too small to change a reported weight at
# double precision.
_HALF_LIVES_PER_EPOCH = 200
_NEGLIGIBLE_WEIGHT = 1e-12


def aggregate_daily_sentiment(headlines: DataFrame) -> DataFrame:
    """Compute daily class counts, `tone` and `mean_score` per ticker and for the whole market."""
    by_day = filter_dated_headlines(headlines).groupBy(*NEWS_DAY_KEY)
    daily_totals = by_day.agg(
        *class_counts(),
        F.sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("scores"),
    )
    scopes = F.create_map(F.lit("ticker"), F.col("ticker"), F.lit("market"), F.lit(""))
    scoped_totals = daily_totals.select(
        F.explode(scopes).alias("scope", "ticker"), *daily_totals.columns[1:]
    )
    bearish, neutral, bullish = (F.sum(name) for name in CLASSES)
    return scoped_totals.groupBy("scope", *NEWS_DAY_KEY).agg(
        bullish.alias("bullish"),
        neutral.alias("neutral"),
        bearish.alias("bearish"),
        ((bullish - bearish) / (bullish + neutral + bearish)).alias("tone"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
    )


def compute_trailing_totals(headlines: DataFrame, window_days: int = 5) -> DataFrame:
    """Compute trailing class counts, `scores` and `score_sum` per ticker and `span_end`.

    Each window covers the `window_days` days ending on `span_end`. The totals are additive across
    sets of headlines.
    """
    span_end = F.explode(
        F.sequence("news_date", F.date_add("news_date", window_days - 1))
    )
    by_span = (
        filter_dated_headlines(headlines)
        .withColumn("span_end", span_end)
        .groupBy("ticker", "span_end")
    )
    score_count = F.count("sentiment_score").alias("scores")
    return by_span.agg(
        *class_counts(), score_count, F.sum("sentiment_score").alias("score_sum")
    )


def compute_daily_net_sentiment(headlines: DataFrame) -> DataFrame:
    """Count `headlines` and sum their labels as `net_label`, per ticker and `news_date`."""
    aggregates = F.count("*").alias("headlines"), F.sum("sentiment_label").alias(
        "net_label"
    )
    return filter_dated_headlines(headlines).groupBy(*NEWS_DAY_KEY).agg(*aggregates)


def detect_bursts(
    headlines: DataFrame,
    threshold: int = DEFAULT_SPEC.news_items,
    lookback_days: int = 30,
    factor: int = 3,
) -> DataFrame:
    """Return the days on which a ticker's headline count spikes.

    The count must exceed `threshold` and be at least `factor` times the mean of the previous
    `lookback_days` days.
    """
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_count = F.coalesce(F.sum("headlines").over(lookback_window), F.lit(0))
    daily_counts = compute_daily_net_sentiment(headlines).select(
        *NEWS_DAY_KEY, "headlines", prior_count.alias("prior_headlines"), "net_label"
    )
    current_count = F.col("headlines")
    return daily_counts.filter(
        (current_count > threshold)
        & (current_count * lookback_days >= factor * F.col("prior_headlines"))
    )


def compute_decayed_weights(
    calendar: DataFrame, headlines: DataFrame, half_life: int = 5
) -> DataFrame:
    """Compute exponentially decayed sums of bullish and bearish scores for each calendar row.

    A score halves every `half_life` days. Scores are scaled up relative to a fixed origin, added to
    a running sum and scaled back to the row's date, which avoids a range join between headlines and
    later days. The origin resets every epoch so that the scale factor cannot overflow a double, and
    each headline contributes to its own epoch and the next.
    """
    classes = ("bullish", "bearish")
    epoch_days = half_life * _HALF_LIVES_PER_EPOCH
    day_no = F.unix_date("price_date")
    epoch = F.floor(day_no / epoch_days)
    scale_factor = F.pow(2.0, (day_no - F.col("era") * epoch_days) / half_life)
    cumulative_window = Window.partitionBy("ticker", "era").orderBy("price_date")

    def sum_class_scores(name: str) -> Column:
        in_class = F.col("sentiment_label") == POLARITY[name]
        return F.sum(F.when(in_class, F.col("sentiment_score"))).alias(name)

    def compute_decayed_sum(name: str) -> Column:
        return (
            F.sum(F.col(name) * scale_factor).over(cumulative_window) / scale_factor
        ).alias(name)

    def zero_if_negligible(name: str) -> Column:
        weight = F.when(F.col(name) >= _NEGLIGIBLE_WEIGHT, F.col(name)).otherwise(0.0)
        return weight.alias(f"{name}_weight")

    by_day = filter_dated_headlines(headlines).groupBy(
        "ticker", F.col("news_date").alias("price_date")
    )
    daily_scores = by_day.agg(*map(sum_class_scores, classes)).withColumn(
        "era", F.explode(F.array(epoch, epoch + 1))
    )
    calendar_days = calendar.select(
        *DAY_KEY, epoch.alias("era"), F.lit(True).alias("wanted")
    )
    combined = calendar_days.unionByName(daily_scores, allowMissingColumns=True)
    weights = combined.select(*DAY_KEY, "wanted", *map(compute_decayed_sum, classes))
    return weights.filter("wanted").select(*DAY_KEY, *map(zero_if_negligible, classes))


def reach(news: DataFrame) -> DataFrame:
    """Count rows and estimate distinct headlines and tickers per feed and month, with `all` totals.

    Each row is sketched only once; the totals come from merging the HyperLogLog sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash first because sketches ignore empty strings, which count as a value here.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, _SKETCH_BITS)

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)

    group_cols = ["feed", "news_month"]
    dated_news = filter_dated_headlines(with_published_at(news)).withColumn(
        "news_month", year_month(F.col("news_date"))
    )
    sketches = dated_news.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        build_sketch("headline").alias("texts"),
        build_sketch("ticker").alias("tickers"),
    )
    for name in group_cols:
        sketches = sketches.withColumn(name, F.explode(F.array(name, F.lit("all"))))
    row_count = F.sum("row_count").alias("row_count")
    return sketches.groupBy(*group_cols).agg(
        row_count, estimate_distinct("texts"), estimate_distinct("tickers")
    )


def find_dominant_tickers(
    news: DataFrame, watchlist: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the tickers with at least `min_percent` of a year's headlines, with a `watched` flag.

    Per-ticker counts are combined map-side, so exact counts cost no more than a sketch.
    """
    dated_news = filter_dated_headlines(with_published_at(news.dropna(subset="ticker")))
    ticker_counts = dated_news.groupBy(
        F.year("news_date").alias("news_year"), "ticker"
    ).agg(F.count("*").alias("headlines"))
    yearly_totals = ticker_counts.groupBy("news_year").agg(
        F.sum("headlines").alias("in_year")
    )
    # Safe to broadcast: there is only one row per calendar year.
    with_totals = ticker_counts.join(F.broadcast(yearly_totals), "news_year")
    dominant_tickers = with_totals.filter(
        F.col("headlines") * 100 >= F.col("in_year") * min_percent
    )
    return flag_watched(dominant_tickers, watchlist).select(
        "news_year", "ticker", "headlines", "watched"
    )
