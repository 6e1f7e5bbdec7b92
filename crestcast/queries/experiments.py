"""Experiments with training strategies, alternative models and price window shapes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.models import (
    clustering,
    direction,
    experiments,
    neighbours,
    per_ticker,
    ridge,
)
from crestcast.operators.samples import SAMPLE_KEY, with_recent_news
from crestcast.operators.splits import per_ticker_split, side, time_split
from crestcast.operators.windows import build_trading_windows
from crestcast.plans.jobs import run_scaling_job
from crestcast.queries.dataset import Dataset, resolve_output_folder
from crestcast.sources.parquet import write_table
from crestcast.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def news_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation comparing the network's out-of-time errors with and without news features."""
    dataset = Dataset(spark, data_dir)
    return experiments.run_news_ablation(
        checkpoint(dataset.features()), dataset.network("initial")
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each of the last four quarters with a network trained on the preceding data."""
    dataset = Dataset(spark, data_dir)
    return experiments.walk_forward(
        checkpoint(dataset.features()), dataset.network("initial")
    )


def tune_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune hidden width and learning rate, saving the network with the lowest out-of-time error."""
    features = checkpoint(Dataset(spark, data_dir).features())
    return experiments.tune_hyperparameters(
        features, resolve_output_folder(spark, output)
    )


def per_ticker_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save one network per ticker on its earlier samples, then score all its samples."""
    dataset = Dataset(spark, data_dir)
    initial_network = dataset.network("initial")
    features = checkpoint(per_ticker_split(dataset.features()))
    fitted = per_ticker.fit_per_ticker(side(features, "train"), initial_network)
    models = write_table(fitted, resolve_output_folder(spark, output))
    return per_ticker.predict_per_ticker(features, models, initial_network)


def ridge_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression, write its `scaling` and `coefficients`, and return its forecasts."""
    output = resolve_output_folder(spark, output)
    features = time_split(checkpoint(Dataset(spark, data_dir).features()))
    scaled = run_scaling_job(features, f"{output}/scaling")
    model = write_table(
        ridge.fit_ridge(side(scaled, "train")), f"{output}/coefficients"
    )
    predictions = ridge.predict_ridge(scaled, model)
    return predictions.select(
        *SAMPLE_KEY, "split", F.col("label").alias("actual"), "predicted"
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier and predict the probability that each window's next high exceeds its last.

    Writes the `model` and a `report` of its test AUC to `output`, which must be a new folder.
    """
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    windows = time_split(
        checkpoint(with_recent_news(dataset.windows(), dataset.headlines()))
    )
    features = direction.with_direction_inputs(windows).select(
        *SAMPLE_KEY, "split", "rose", "inputs"
    )
    features = checkpoint(features)
    model = direction.fit_direction(side(features, "train"))
    if model is not None:
        model.save(f"{output}/model")
    predictions = direction.predict_direction(features, model).drop("inputs")
    report = write_table(
        direction.area_under_roc(side(predictions, "test")), f"{output}/report"
    )
    log.info("direction classifier on its test rows: %s", report.first().asDict())
    return predictions


def window_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each trading-day window to one of eight shape clusters and write the centroids."""
    windows = build_trading_windows(Dataset(spark, data_dir).daily())
    shapes = checkpoint(clustering.with_shape(windows).select(*SAMPLE_KEY, "shape"))
    clusters = clustering.find_clusters(shapes)
    write_table(clusters.table(spark), resolve_output_folder(spark, output))
    return shapes.withColumn("member", clusters.membership()).select(
        *SAMPLE_KEY, "member.*"
    )


def similar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by shape of each ticker's latest window.

    Neighbours are historical windows of other tickers, returned with their subsequent outcomes.
    """
    return neighbours.find_nearest_windows(
        build_trading_windows(Dataset(spark, data_dir).daily()), exact=True
    )
