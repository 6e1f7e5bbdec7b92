"""Forecast pipeline jobs. Each job overwrites its previous output."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.metrics import error_metrics
from crestcast.models.inference import to_chart_series, mean_squared_errors, predict
from crestcast.models.network import Network
from crestcast.models.shards import packed
from crestcast.models.store import RoundLog, save_network
from crestcast.models.training import TrainingRun, train_with_checkpoints
from crestcast.operators.features import (
    assemble_feature_vectors,
    compute_feature_stats,
    standardise,
)
from crestcast.operators.headlines import in_order, score_headlines
from crestcast.operators.prices import aggregate_daily_highs
from crestcast.operators.samples import SAMPLE_KEY, attach_news
from crestcast.operators.splits import random_shards, random_split, side
from crestcast.operators.windows import build_labelled_windows
from crestcast.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_SPEC,
    SampleSpec,
    TrainingSchedule,
)
from crestcast.sources.parquet import read_table, write_table
from crestcast.sources.tables import create_small_df
from crestcast.sources.workspace import checkpoint

log = logging.getLogger(__name__)


class ModelRun(NamedTuple):
    """Outputs of the model job.

    Attributes:
        network: the trained network.
        outcomes: `split` and `actual` for every sample, plus `predicted` for test rows.
        report: a single row with row counts, the prediction count and test error metrics.
        losses: each shard's loss at every fifth local step, and each round's `test_mse`.
    """

    network: Network
    outcomes: DataFrame
    report: DataFrame
    losses: DataFrame


def run_news_job(
    news: DataFrame, watchlist: DataFrame, classifier: Classifier, path: str
) -> DataFrame:
    """Score sentiment for watchlist headlines and write them sorted by ticker and time."""
    return write_table(in_order(score_headlines(news, watchlist, classifier)), path)


def run_price_job(
    prices: DataFrame, path: str, spec: SampleSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build and write labelled windows from rows with `ticker`, `price_date` and `high_price`."""
    return write_table(
        build_labelled_windows(aggregate_daily_highs(prices), spec), path
    )


def run_sample_job(
    spark: SparkSession,
    headlines_path: str,
    windows_path: str,
    path: str,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build and write samples from the outputs of the news and price jobs."""
    windows = read_table(spark, windows_path)
    headlines = read_table(spark, headlines_path)
    return write_table(attach_news(windows, headlines, spec), path)


def run_scaling_job(features: DataFrame, path: str) -> DataFrame:
    """Write each feature's `train` mean and standard deviation, and use them to scale all rows."""
    return standardise(
        features, write_table(compute_feature_stats(side(features, "train")), path)
    )


def run_model_job(
    spark: SparkSession,
    samples_path: str,
    folder: str,
    initial_network: Network | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    spec: SampleSpec = DEFAULT_SPEC,
    round_log: RoundLog | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> ModelRun:
    """Train on a random 80% of the stored samples and evaluate on the rest.

    If `initial_network` is omitted, training starts from seeded random weights. To customise
    splitting or sharding, pass an `arrange` function that adds `split` and `shard_no` to the
    features. Writes `weights`, `losses`, `report` and `series` (the test set's highs and
    predictions) under `folder`.
    """
    features = assemble_feature_vectors(read_table(spark, samples_path), spec)
    features = (
        arrange(features) if arrange else _split_and_shard_randomly(features, schedule)
    )
    train_df = side(features, "train")
    initial_network = initial_network or Network.random(spec.width, seed=schedule.seed)
    with packed(train_df) as shards:
        run = train_with_checkpoints(shards, initial_network, schedule, round_log)
    network = run.network
    test_df = side(features, "test").drop("shard_no")
    save_network(spark, network, f"{folder}/weights", sample_spec=asdict(spec))
    losses = write_table(_build_loss_history(run, test_df), f"{folder}/losses")

    test_predictions = checkpoint(predict(test_df, network))
    write_table(to_chart_series(test_predictions), f"{folder}/series")

    train_actuals = train_df.select(
        *SAMPLE_KEY, "split", F.col("label").alias("actual")
    )
    outcomes = train_actuals.unionByName(test_predictions, allowMissingColumns=True)
    report = write_table(_build_report(outcomes), f"{folder}/report")
    log.info("model job: %s", report.first().asDict())
    return ModelRun(network, outcomes, report, losses)


def _split_and_shard_randomly(
    features: DataFrame, schedule: TrainingSchedule
) -> DataFrame:
    return random_shards(
        random_split(features, seed=schedule.seed), schedule.shards, schedule.seed
    )


def _build_loss_history(run: TrainingRun, test_df: DataFrame) -> DataFrame:
    """Join the training losses with each round's test MSE, computed after training completes."""
    test_mses = mean_squared_errors(test_df, [result.network for result in run.rounds])
    mse_rows = zip((result.round_no for result in run.rounds), test_mses, strict=True)
    mse_df = create_small_df(
        test_df.sparkSession, mse_rows, "round_no int, test_mse double"
    )
    return (
        run.losses(test_df.sparkSession)
        .join(F.broadcast(mse_df), "round_no")
        .coalesce(1)
    )


def _build_report(outcomes: DataFrame) -> DataFrame:
    is_test = F.col("split") == "test"
    return outcomes.withColumn("actual", F.when(is_test, F.col("actual"))).agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count("predicted").alias("predictions"),
        *error_metrics(),
    )
