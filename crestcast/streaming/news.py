"""Streaming jobs for news headlines.

Each micro-batch is scored as a static DataFrame, so any batch classifier and watchlist can be used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crestcast.classifiers.base import Classifier
from crestcast.operators.headlines import filter_dated_headlines, score_headlines
from crestcast.operators.joins import salted_join
from crestcast.operators.news_flow import compute_trailing_totals
from crestcast.operators.prices import (
    DAY_KEY,
    aggregate_daily_highs,
    build_date_range_filter,
    parse_prices,
    trading_days,
)
from crestcast.sources.tables import create_small_df
from crestcast.sources.versioned import VersionedTable
from crestcast.sources.workspace import checkpoint
from crestcast.streaming import runner

_SCORED_SCHEMA = (
    "file_path string, feed string, ticker string, published_at timestamp_ltz, headline string, "
    "sentiment_label int, sentiment_score double"
)
_SPAN_KEY = ["ticker", "span_end"]
_HEADLINE_ID = ["batch", "row_no"]
_SENTIMENT_COLUMNS = ["ticker", "published_at", "sentiment_label", "sentiment_score"]
_OUTCOME_COLUMNS = [*_SENTIMENT_COLUMNS, "price_date", "next_high"]


def score_news_stream(
    news_df: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score headlines for watchlist tickers and append them to a Parquet table exactly once."""
    table = VersionedTable(news_df.sparkSession, f"{output_dir}/headlines")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.commit(
            score_headlines(batch_df, watchlist, classifier, ["file_path", "feed"]),
            tag=tag,
        )

    return runner.for_each_batch(news_df, process_batch, output_dir, every)


def read_scored_news(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scored headlines written by `score_news_stream`."""
    table = VersionedTable(spark, f"{output_dir}/headlines")
    return (
        table.read() if table.exists() else create_small_df(spark, [], _SCORED_SCHEMA)
    )


def maintain_trailing_sentiment(
    news_df: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
    output_dir: str,
    window_days: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window sentiment per watchlist ticker for `read_trailing_sentiment`.

    Totals are stored only in the output table, so there is no streaming state to grow.
    """
    table = VersionedTable(news_df.sparkSession, f"{output_dir}/tone", _SPAN_KEY)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        totals_df = compute_trailing_totals(
            score_headlines(batch_df, watchlist, classifier), window_days
        )
        if table.exists():
            increments_df = checkpoint(totals_df)
            existing_df = table.read_for(increments_df).join(
                increments_df, _SPAN_KEY, "left_semi"
            )
            sums = (
                F.sum(name).alias(name)
                for name in increments_df.drop(*_SPAN_KEY).columns
            )
            totals_df = (
                existing_df.unionByName(increments_df).groupBy(*_SPAN_KEY).agg(*sums)
            )
        table.commit(totals_df, tag=tag)

    return runner.for_each_batch(news_df, process_batch, output_dir, every)


def read_trailing_sentiment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return class counts and `mean_score` per window written by `maintain_trailing_sentiment`."""
    totals_df = VersionedTable(spark, f"{output_dir}/tone", _SPAN_KEY).read()
    mean_score = F.try_divide("score_sum", "scores")
    return totals_df.withColumn("mean_score", mean_score).drop("score_sum", "scores")


def maintain_news_outcomes(
    news_df: DataFrame,
    prices_df: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join each headline to its ticker's high on the next calendar day, once both are available.

    A stream-stream join could not update a result when a higher price arrives for its day, and
    would keep both inputs in unbounded state. Both sides are persisted to tables instead. Each
    micro-batch reads only its own tickers and dates, and writes only new or updated results.
    """
    spark = news_df.sparkSession
    headlines_table = VersionedTable(spark, f"{output_dir}/headlines", order=DAY_KEY)
    highs_table = VersionedTable(spark, f"{output_dir}/highs", DAY_KEY)
    outcomes_table = _outcome_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        scored_df = filter_dated_headlines(
            score_headlines(batch_df.filter("is_news"), watchlist, classifier)
        )
        new_headlines_df = scored_df.select(
            F.lit(tag).alias("batch"),
            F.monotonically_increasing_id().alias("row_no"),
            *_SENTIMENT_COLUMNS,
            F.date_add("news_date", 1).alias("price_date"),
        )
        new_headlines_df = checkpoint(new_headlines_df)
        headlines_table.commit(new_headlines_df, tag=tag)

        parsed_df = parse_prices(batch_df.filter("NOT is_news").drop("ticker"))
        new_highs_df = trading_days(aggregate_daily_highs(parsed_df))
        # Days affected by this batch. `quote` is set only where the batch contains a high.
        affected_df = new_highs_df.unionByName(
            new_headlines_df.select(*DAY_KEY), allowMissingColumns=True
        )
        days_df = checkpoint(
            affected_df.groupBy(*DAY_KEY).agg(F.max("high").alias("quote"))
        )
        if highs_table.exists():
            days_df = days_df.join(
                _read_nearby_days(highs_table, days_df), DAY_KEY, "left"
            )
            highs_df = checkpoint(
                trading_days(days_df.withColumn("high", F.greatest("quote", "high")))
            )
        else:
            highs_df = trading_days(days_df.withColumn("high", F.col("quote")))
        has_new_quote = F.col("quote").isNotNull()
        highs_table.commit(highs_df.filter(has_new_quote).drop("quote"), tag=tag)

        # A replay may generate different headline IDs, so read back the ones first committed.
        joined_df = salted_join(
            _read_nearby_days(headlines_table, highs_df), highs_df, DAY_KEY, "inner"
        )
        changed_df = joined_df.filter((F.col("batch") == tag) | has_new_quote)
        upserts_df = changed_df.withColumnRenamed("high", "next_high")
        outcomes_table.commit(
            upserts_df.select(*_HEADLINE_ID, *_OUTCOME_COLUMNS), tag=tag
        )

    # Prune columns up front: a micro-batch reads all of its stream's columns, even unused ones.
    headlines_df = news_df.select(
        "ticker", "published", "headline", F.lit(True).alias("is_news")
    )
    quotes_df = prices_df.select(
        "file_path", "trade_date", "high_price", F.lit(False).alias("is_news")
    )
    combined_df = headlines_df.unionByName(quotes_df, allowMissingColumns=True)
    return runner.for_each_batch(combined_df, process_batch, output_dir, every)


def outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the headline-price pairs written by `maintain_news_outcomes`."""
    return _outcome_table(spark, output_dir).read().select(*_OUTCOME_COLUMNS)


def _outcome_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/pairs", ["ticker", *_HEADLINE_ID])


def _read_nearby_days(table: VersionedTable, lookup_df: DataFrame) -> DataFrame:
    return table.read_for(lookup_df).filter(build_date_range_filter(lookup_df))
