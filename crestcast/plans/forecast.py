"""End-to-end pipeline from CSV files to a trained model and its error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.dates import utc_date
from crestcast.models.network import Network
from crestcast.models.store import RoundLog, find_network
from crestcast.plans import jobs
from crestcast.plans.serving import run_forecast_job
from crestcast.plans.stages import Stage, get_last_finished_attempt, run_stages
from crestcast.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_SPEC,
    SampleSpec,
    TrainingSchedule,
)
from crestcast.sources.csv_lines import Paths
from crestcast.sources.news_csv import read_feeds
from crestcast.sources.parquet import read_table
from crestcast.sources.price_csv import read_price_files
from crestcast.sources.tables import create_small_df

# Stage names, also used as their output directory names.
HEADLINES_DIR = "scored_headlines"
WINDOWS_DIR = "price_windows"
SAMPLES_DIR = "training_samples"
MODEL_DIR = "model"
FORECASTS_DIR = "forecasts"


def run_forecast(
    spark: SparkSession,
    tickers: Sequence[str] | DataFrame,
    news_files: Paths,
    price_files: Paths,
    output: str,
    classifier: Classifier,
    *,
    start: Network | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    spec: SampleSpec = DEFAULT_SPEC,
    multiline_news: bool = False,
    store_rounds: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the news, price, sample and model jobs in order, and return a single-row summary.

    Args:
        tickers: tickers to select news for, as a list or a DataFrame with a `ticker` column.
        news_files: news feed CSV files, directories or glob patterns.
        price_files: price CSV files, directories or glob patterns; files are named by ticker.
        output: root directory with one subdirectory per job; overwrites those of an earlier run.
        classifier: sentiment classifier used to score the headlines.
        start: initial weights for training; defaults to seeded random weights.
        multiline_news: whether quoted fields in the feeds may contain line breaks.
        store_rounds: checkpoint the weights after each training round for use by `resume`.
        resume: reuse the completed work of an interrupted run with the same arguments.
    """
    news = read_feeds(spark, news_files, multiline_news)
    prices = read_price_files(spark, price_files)
    stages = build_sample_stages(
        news, prices, to_watchlist_df(spark, tickers), classifier, output, spec
    )

    def run_model_stage(path: str) -> None:
        samples_path = f"{output}/{SAMPLES_DIR}"
        # Training checkpoints are only valid for the samples they were trained on.
        rounds_path = (
            f"{path}/rounds-{get_last_finished_attempt(spark, samples_path):04d}"
        )
        round_log = RoundLog(spark, rounds_path) if store_rounds else None
        jobs.run_model_job(spark, samples_path, path, start, schedule, spec, round_log)

    run_stages(spark, stages | {MODEL_DIR: run_model_stage}, output, resume)

    stage_by_metric = {
        "headline_rows": HEADLINES_DIR,
        "window_rows": WINDOWS_DIR,
        "sample_rows": SAMPLES_DIR,
    }
    row_counts = [
        F.lit(read_table(spark, f"{output}/{stage}").count())
        .cast("bigint")
        .alias(metric)
        for metric, stage in stage_by_metric.items()
    ]
    return (
        read_table(spark, f"{output}/{MODEL_DIR}/report")
        .drop("predictions")
        .select(*row_counts, "*")
    )


def forecast_from_run(
    spark: SparkSession,
    output: str,
    price_files: Paths,
    news_files: Paths | None = None,
    tickers: Sequence[str] | DataFrame | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Forecast each ticker's next high with a completed run's model and write to its `forecasts`.

    Uses the run's stored headlines plus any additional news about `tickers` in `news_files`.
    """
    weights = read_table(spark, f"{output}/{MODEL_DIR}/weights")
    return run_forecast_job(
        find_network(weights, "trained"),
        read_table(spark, f"{output}/{HEADLINES_DIR}"),
        price_files,
        f"{output}/{FORECASTS_DIR}",
        news_files=news_files,
        watchlist=None if tickers is None else to_watchlist_df(spark, tickers),
        classifier=classifier,
        spec=SampleSpec(**weights.select("sample_spec.*").first().asDict()),
    )


def build_sample_stages(
    news: DataFrame,
    prices: DataFrame,
    watchlist: DataFrame,
    classifier: Classifier,
    output: str,
    spec: SampleSpec = DEFAULT_SPEC,
) -> dict[str, Stage]:
    """Build the headline, window and sample stages for `run_stages` to execute under `output`."""
    input_paths = f"{output}/{HEADLINES_DIR}", f"{output}/{WINDOWS_DIR}"
    return {
        HEADLINES_DIR: lambda path: jobs.run_news_job(
            news, watchlist, classifier, path
        ),
        WINDOWS_DIR: lambda path: jobs.run_price_job(prices, path, spec),
        SAMPLES_DIR: lambda path: jobs.run_sample_job(
            news.sparkSession, *input_paths, path, spec
        ),
    }


def describe_stages(
    spark: SparkSession, output: str, attempt_by_stage: dict[str, int]
) -> DataFrame:
    """Summarize each sample stage's successful attempt, row count, ticker count and date range."""

    def describe(stage: str) -> DataFrame:
        record_date = (
            utc_date(F.col("published_at"))
            if stage == HEADLINES_DIR
            else F.col("end_date")
        )
        return read_table(spark, f"{output}/{stage}").agg(
            F.lit(stage).alias("stage"),
            F.lit(attempt_by_stage[stage]).alias("attempt"),
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("tickers"),
            F.min(record_date).alias("first_date"),
            F.max(record_date).alias("last_date"),
        )

    return (
        describe(HEADLINES_DIR)
        .union(describe(WINDOWS_DIR))
        .union(describe(SAMPLES_DIR))
    )


def to_watchlist_df(
    spark: SparkSession, tickers: Sequence[str] | DataFrame
) -> DataFrame:
    """Convert a sequence of tickers to a DataFrame, or return a DataFrame unchanged."""
    if isinstance(tickers, DataFrame):
        return tickers
    if isinstance(tickers, str):
        raise TypeError("give the tickers as a list, not as one text")
    return create_small_df(spark, [(ticker,) for ticker in tickers], "ticker string")
