"""Serving jobs: forecast from incoming files and evaluate issued forecasts against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.metrics import error_metrics
from crestcast.models.inference import forecast_next
from crestcast.models.network import Network
from crestcast.operators.headlines import (
    NEWS_DAY_KEY,
    filter_dated_headlines,
    select_watched_stories,
)
from crestcast.operators.prices import DAY_KEY, aggregate_daily_highs, trading_days
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.operators.window_news import get_latest_news_days
from crestcast.plans.maintenance import score_new_stories
from crestcast.settings import DEFAULT_SPEC, SampleSpec
from crestcast.sources.csv_lines import Paths
from crestcast.sources.news_csv import read_news_lines
from crestcast.sources.parquet import write_table
from crestcast.sources.price_csv import read_price_files
from crestcast.sources.workspace import checkpoint


def run_forecast_job(
    network: Network,
    headlines: DataFrame,
    price_files: Paths,
    path: str,
    *,
    news_files: Paths | None = None,
    watchlist: DataFrame | None = None,
    classifier: Classifier | None = None,
    earlier_prices: DataFrame | None = None,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Forecast each ticker's next high using its latest news, and write the forecasts to `path`.

    `delivered_headlines` counts a forecast's headlines from `news_files`, before truncation.

    Args:
        network: the trained model.
        headlines: previously stored scored headlines. These are not reclassified.
        price_files: price files named by ticker, or folders or glob patterns that locate them.
        news_files: new headline files, folders or glob patterns. Stories on the `watchlist` that
            are not already in `headlines` are deduplicated and scored with `classifier`.
        earlier_prices: historical prices to union with the files. Duplicate days use the max high.
    """
    spark = headlines.sparkSession
    prices = read_price_files(spark, price_files).select(*DAY_KEY, "high_price")
    if earlier_prices is not None:
        prices = prices.union(earlier_prices.select(*prices.columns))
    daily_highs = checkpoint(aggregate_daily_highs(prices))

    new_headlines = headlines.limit(0)
    if news_files:
        if watchlist is None or classifier is None:
            raise ValueError("new headline files need a watchlist and a classifier")
        stories = select_watched_stories(read_news_lines(spark, news_files), watchlist)
        new_headlines = checkpoint(score_new_stories(stories, headlines, classifier))

    news = headlines.select(*new_headlines.columns).union(new_headlines)
    daily_counts = filter_dated_headlines(new_headlines).groupBy(*NEWS_DAY_KEY).count()
    recent_counts = get_latest_news_days(daily_highs, spec).join(
        daily_counts, NEWS_DAY_KEY
    )
    ticker_counts = recent_counts.groupBy("ticker").agg(
        F.sum("count").alias("delivered_headlines")
    )
    forecasts = forecast_next(daily_highs, news, network, spec).join(
        ticker_counts, "ticker", "left"
    )
    columns = [
        *SAMPLE_KEY,
        "forecast_date",
        "news_items",
        "delivered_headlines",
        "predicted",
    ]
    return write_table(
        forecasts.fillna(0, ["delivered_headlines"]).select(*columns), path
    )


def attach_actuals(forecasts: DataFrame, daily_highs: DataFrame) -> DataFrame:
    """Join each forecast to the first positive high after its `end_date`, or nulls if none yet."""
    candidates = trading_days(daily_highs).join(forecasts.select(*SAMPLE_KEY), "ticker")
    actuals = (
        candidates.filter("price_date > end_date")
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.min("price_date").alias("settled_on"),
            F.min_by("high", "price_date").alias("actual"),
        )
    )
    settled = forecasts.select(*SAMPLE_KEY, "predicted").join(
        actuals, SAMPLE_KEY, "left"
    )
    return settled.withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual")))


def run_settlement_job(
    forecasts: DataFrame, daily_highs: DataFrame, folder: str
) -> DataFrame:
    """Write forecasts and actuals to `settled`, and error metrics for matched rows to `report`."""
    settled = write_table(attach_actuals(forecasts, daily_highs), f"{folder}/settled")
    counts = F.count("*").alias("issued"), F.count("actual").alias("settled")
    write_table(settled.agg(*counts, *error_metrics()), f"{folder}/report")
    return settled
