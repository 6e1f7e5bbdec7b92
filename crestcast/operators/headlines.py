"""Score headlines from raw news feeds and aggregate them by ticker and day."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.arrays import evaluate_once
from crestcast.functions.dates import utc_date
from crestcast.functions.parsing import strict_timestamp
from crestcast.functions.sentiment import confidence, polarity
from crestcast.operators.joins import make_ticker_filter
from crestcast.operators.ranking import top_n_per_group
from crestcast.session import get_shuffle_partitions
from crestcast.sources.workspace import checkpoint

STORY_KEY = ["ticker", "published_at", "headline"]
NEWS_DAY_KEY = ["ticker", "news_date"]

# A news item holds the fields of a scored headline that samples use, listed here in sort order.
_ITEM_COLUMNS = ["published_at", "label", "score"]


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds, tagging each row with its feed name in `feed`. Duplicates are kept."""
    tagged_feeds = (
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose ticker exactly matches a watchlist entry."""
    return make_ticker_filter(watchlist)(df)


def flag_watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a `watched` flag. Expects input already aggregated by ticker, so there is no hot key."""
    watched_tickers = watchlist.select(
        "ticker", F.lit(True).alias("watched")
    ).distinct()
    return df.join(watched_tickers, "ticker", "left").fillna(False, ["watched"])


def with_published_at(news: DataFrame) -> DataFrame:
    """Parse `published` into a `published_at` column, which is null for invalid timestamps."""
    timestamp = evaluate_once(strict_timestamp(F.col("published")))
    return news.select("*", timestamp.alias("published_at"))


def with_news_date(headlines: DataFrame) -> DataFrame:
    """Add `news_date`, the UTC date of `published_at`."""
    return headlines.withColumn("news_date", utc_date(F.col("published_at")))


def filter_dated_headlines(headlines: DataFrame) -> DataFrame:
    """Drop headlines without a timestamp and add `news_date`."""
    return with_news_date(headlines.filter(F.col("published_at").isNotNull()))


def select_watched_stories(
    news: DataFrame, watchlist: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by ticker, timestamp and headline, for watched tickers."""
    return with_published_at(filter_by_watchlist(news, watchlist)).select(
        *keep, *STORY_KEY
    )


def with_sentiment(stories: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `sentiment_label` (-1, 0 or 1) and `sentiment_score`; 0 and null for a null headline."""
    return classifier(stories).select(
        *stories.columns,
        polarity(F.col("sentiment.label")).alias("sentiment_label"),
        F.col("sentiment.score").alias("sentiment_score"),
    )


def score_headlines(
    news: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return watched headlines with timestamp and sentiment, filtering before classification."""
    return with_sentiment(select_watched_stories(news, watchlist, keep), classifier)


def score_distinct(news: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each distinct headline with its `occurrences`, `label`, `polarity` and `score`."""
    headline_counts = news.dropna(subset="headline").groupBy("headline").count()
    return classifier(headline_counts).select(
        "headline",
        F.col("count").alias("occurrences"),
        "sentiment.label",
        polarity(F.col("sentiment.label")).alias("polarity"),
        "sentiment.score",
    )


def in_order(headlines: DataFrame) -> DataFrame:
    """Sort by ticker and timestamp, nulls first.

    A global sort reads its input twice, so checkpoint first to run any upstream classifier only
    once. The row ID is a tiebreaker that lets a large group of equal timestamps span partitions.
    """
    checkpointed = checkpoint(
        headlines.withColumn("row_no", F.monotonically_increasing_id())
    )
    return checkpointed.orderBy("ticker", "published_at", "row_no").drop("row_no")


def get_first_stories(stories: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first `limit` stories by ticker, time and headline (nulls first), with `row_no`."""
    row_no = F.row_number().over(Window.orderBy(*STORY_KEY))
    # Each partition sends its top rows to a single task, so cap the number of partitions.
    coalesced = stories.coalesce(get_shuffle_partitions(stories.sparkSession))
    return (
        coalesced.orderBy(*STORY_KEY).limit(limit).select(row_no.alias("row_no"), "*")
    )


def collect_daily_items(
    headlines: DataFrame, limit: int, oldest: bool = True
) -> DataFrame:
    """Collect the `limit` oldest or newest news `items` per ticker and `news_date`, in order.

    A multi-day list capped at `limit` items never needs more than that from a single day, so bursts
    of headlines can be truncated before the shuffle without affecting results.
    """
    sort_cols = _ITEM_COLUMNS if oldest else [F.desc(name) for name in _ITEM_COLUMNS]
    top_items = top_n_per_group(
        _select_news_items(headlines), NEWS_DAY_KEY, sort_cols, limit, "item_no"
    )
    # A window can reuse the existing sort order, whereas an aggregation cannot.
    ordered_window = Window.partitionBy(*NEWS_DAY_KEY).orderBy(*sort_cols)
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_items = top_items.withColumn(
        "items", F.collect_list(F.struct(*_ITEM_COLUMNS)).over(full_day_window)
    )
    return with_items.filter("item_no = 1").select(*NEWS_DAY_KEY, "items")


def run_length_encode_daily(headlines: DataFrame) -> DataFrame:
    """Return the `headlines` count and sorted run-length-encoded `runs` per ticker and `news_date`.

    Identical items are counted before the shuffle and form one run. Each day's array size is thus
    bounded by the number of seconds in a day and the number of distinct classifier scores.
    """
    item_counts = (
        _select_news_items(headlines).groupBy(*NEWS_DAY_KEY, *_ITEM_COLUMNS).count()
    )
    run = F.struct(*_ITEM_COLUMNS, F.col("count").cast("int").alias("copies"))
    return item_counts.groupBy(*NEWS_DAY_KEY).agg(
        F.sum("count").alias("headlines"),
        F.sort_array(F.collect_list(run)).alias("runs"),
    )


def run_length_decode(runs: Column, field: str) -> Column:
    """Expand the runs into an array with the `label` or `score` of every item."""
    return F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run[field], run.copies))
    )


def collect_daily_lists(headlines: DataFrame) -> DataFrame:
    """Return the headline count and ordered `labels` and `scores` per ticker and `news_date`."""
    array_cols = (
        run_length_decode(F.col("runs"), field).alias(f"{field}s")
        for field in ("label", "score")
    )
    return run_length_encode_daily(headlines).select(
        *NEWS_DAY_KEY, "headlines", *array_cols
    )


def _select_news_items(headlines: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    score = confidence(F.col("sentiment_score"))
    return filter_dated_headlines(headlines).select(
        *NEWS_DAY_KEY, "published_at", label.alias("label"), score.alias("score")
    )
