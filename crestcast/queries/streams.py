"""Backfills that replay full tables through the streaming jobs in several batches.

Each job stops after every batch and resumes from its checkpoint. The output must be a new
directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crestcast.plans.maintenance import create_headline_store
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.queries.files import READ_NEWS_CSV_SQL
from crestcast.queries.forecasts import next_forecast_sql
from crestcast.queries.maintenance import MERGED_SERIES_SQL, WINNING_UPDATES_SQL
from crestcast.queries.news import (
    CLASS_COUNTS_SQL,
    DATED_ROWS_SQL,
    SCORED_COLUMNS,
    scored_sql,
)
from crestcast.queries.prices import PRICE_WINDOWS_SQL, TRADING_DAYS_SQL
from crestcast.sources.news_csv import stream_news_files, unpack_news_files
from crestcast.sources.workspace import checkpoint, new_scratch_path
from crestcast.streaming import news, prices
from crestcast.streaming.replay import in_parts, split_by_time, replay
from crestcast.streaming.training import QuarterlyTrainer


def stream_scored_headlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming headline files, appending each row for a watchlist ticker exactly once."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    landing_dir = new_scratch_path(spark, "inbox")
    classifier = dataset.classifier()
    for batch_index, files_df in enumerate(in_parts(dataset.table("news_files"))):
        unpack_news_files(files_df, f"{landing_dir}/delivery-{batch_index:04d}")
        # Defining the stream lists the whole landing directory, so reuse it across restarts.
        if not batch_index:
            lines_df = stream_news_files(spark, landing_dir)
        news.score_news_stream(
            lines_df, dataset.watchlist(), classifier, output
        ).awaitTermination()
    return news.read_scored_news(spark, output)


STREAM_SCORED_HEADLINES_SQL = f"""
SELECT file_path, feed, {SCORED_COLUMNS} FROM ({scored_sql(READ_NEWS_CSV_SQL)})"""


def stream_trailing_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate each watchlist ticker's sentiment over five-day sliding windows."""
    dataset, output = Dataset(spark, data_dir), resolve_output_folder(spark, output)
    classifier = dataset.classifier()

    def start_query(analyst_df: DataFrame, partner_df: DataFrame) -> StreamingQuery:
        return news.maintain_trailing_sentiment(
            analyst_df.union(partner_df), dataset.watchlist(), classifier, output
        )

    replay(start_query, *map(in_parts, dataset.feeds().values()))
    return news.read_trailing_sentiment(spark, output)


STREAM_TRAILING_SENTIMENT_SQL = f"""
SELECT ticker, span_end, {CLASS_COUNTS_SQL}, avg(sentiment_score) AS mean_score
FROM (SELECT *, news_date + unnest([0, 1, 2, 3, 4]) AS span_end FROM ({DATED_ROWS_SQL}))
GROUP BY ticker, span_end"""


def stream_news_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join incoming headlines to the next day's high as soon as both are available."""
    dataset, output = Dataset(spark, data_dir), resolve_output_folder(spark, output)
    watchlist = dataset.watchlist()
    classifier = dataset.classifier()

    def start_query(
        analyst_df: DataFrame, partner_df: DataFrame, prices_df: DataFrame
    ) -> StreamingQuery:
        return news.maintain_news_outcomes(
            analyst_df.union(partner_df), prices_df, watchlist, classifier, output
        )

    replay(
        start_query,
        *map(in_parts, [*dataset.feeds().values(), dataset.table("daily_prices")]),
    )
    return news.outcomes(spark, output)


STREAM_NEWS_OUTCOMES_SQL = f"""
SELECT n.ticker, published_at, sentiment_label, sentiment_score, price_date, high AS next_high
FROM ({DATED_ROWS_SQL}) n
JOIN ({TRADING_DAYS_SQL}) t ON t.ticker = n.ticker AND price_date = news_date + 1"""


def stream_price_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each daily price's latest version despite late, duplicate or out-of-order updates."""
    output = resolve_output_folder(spark, output)
    update_batches = in_parts(Dataset(spark, data_dir).table("price_updates"))
    replay(lambda stream_df: prices.maintain_prices(stream_df, output), update_batches)
    return prices.price_table(spark, output).read()


STREAM_PRICE_UPSERTS_SQL = WINNING_UPDATES_SQL


def stream_price_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the labelled price windows, recomputing any affected by late or duplicate dates."""
    output = resolve_output_folder(spark, output)
    price_batches = in_parts(Dataset(spark, data_dir).table("daily_prices"))
    replay(lambda stream_df: prices.maintain_windows(stream_df, output), price_batches)
    return prices.window_table(spark, output).read()


STREAM_PRICE_WINDOWS_SQL = PRICE_WINDOWS_SQL


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each ticker's next-day forecast whenever a price update for it arrives."""
    dataset, output = Dataset(spark, data_dir), resolve_output_folder(spark, output)
    headline_store = create_headline_store(
        dataset.headlines().drop("headline"), f"{output}/news"
    )
    network = dataset.network("served")

    def start_query(updates_df: DataFrame) -> StreamingQuery:
        return prices.maintain_forecasts(
            updates_df, dataset.daily(), headline_store, network, output
        )

    replay(start_query, in_parts(dataset.table("price_updates")))
    return prices.forecast_table(spark, output).read()


STREAM_LATEST_FORECAST_SQL = next_forecast_sql(MERGED_SERIES_SQL)


def stream_online_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train incrementally as samples arrive, evaluating on each quarter before training on it."""
    dataset = Dataset(spark, data_dir)
    trainer = QuarterlyTrainer(
        spark, resolve_output_folder(spark, output), dataset.network("initial")
    )
    replay(trainer.follow, split_by_time(checkpoint(dataset.features()), "end_date"))
    trainer.finish()
    return trainer.history()
