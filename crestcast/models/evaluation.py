"""Evaluation and error analysis reports for stored models.

A `predictions` DataFrame has the columns `ticker`, `end_date`, `actual` and `predicted`. Reports
that inspect the sample also require `stock_highs_30d` or `news_sentiment_5d`.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.arrays import last_positive
from crestcast.functions.dates import year_month
from crestcast.functions.metrics import error_metrics, mae, rmse
from crestcast.functions.vectors import row_slices, to_matrix
from crestcast.models.inference import prediction_array_column
from crestcast.models.network import CACHE_BLOCK_VALUES, Network
from crestcast.models.store import iter_networks
from crestcast.operators.features import compute_feature_stats
from crestcast.operators.ranking import estimate_percentiles, top_n_per_group
from crestcast.sources.tables import create_small_df

# Networks sent to the executors per scan of the samples; about 10 MB at the default network size.
MODELS_PER_PASS = 256


def compare_models(
    features: DataFrame, models: DataFrame, per_pass: int = MODELS_PER_PASS
) -> DataFrame:
    """Return each stored model's sample count and error metrics, scoring `per_pass` per scan."""
    schema = "model_name string, actual double, predicted double"
    predictions = create_small_df(features.sparkSession, [], schema)
    for batch in itertools.batched(iter_networks(models), per_pass):
        names, networks = zip(*batch, strict=True)
        outputs = features.select(
            "label",
            F.posexplode(prediction_array_column(networks)).alias("at", "output"),
        )
        batch_predictions = outputs.select(
            F.lit(list(names))[F.col("at")], "label", "output"
        )
        predictions = predictions.union(batch_predictions)
    # Add a null row per model so that models with no samples still appear. Metrics ignore nulls.
    padded = predictions.unionByName(
        models.select("model_name"), allowMissingColumns=True
    )
    return padded.groupBy("model_name").agg(
        F.count("actual").alias("samples"), *error_metrics()
    )


def metrics_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute error metrics by ticker, month, weekday and news count, as well as overall."""
    segments = {
        "ticker": F.col("ticker"),
        "month": year_month(F.col("end_date")),
        "weekday": F.weekday("end_date") + 1,
        "news": F.array_size("news_sentiment_5d"),
        "all": F.lit("all"),
    }
    columns = [segment.cast("string").alias(name) for name, segment in segments.items()]
    wide = predictions.select("actual", "predicted", *columns)
    long = wide.unpivot(["actual", "predicted"], list(segments), "dimension", "segment")
    return long.groupBy("dimension", "segment").agg(
        F.count("*").alias("samples"), *error_metrics()
    )


def with_last_high(samples: DataFrame) -> DataFrame:
    """Add `last_high`, the window's latest positive high, and drop rows that have none."""
    valid_samples = samples.filter(F.array_max("stock_highs_30d") > 0)
    return valid_samples.withColumn(
        "last_high", last_positive(F.col("stock_highs_30d"))
    )


def compare_to_naive_baseline(predictions: DataFrame) -> DataFrame:
    """Compare the model's errors per ticker with a naive forecast of the last known high."""
    actual = F.col("actual")
    model_is_closer = F.abs(F.col("predicted") - actual) < F.abs(
        F.col("last_high") - actual
    )
    return (
        with_last_high(predictions)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("samples"),
            mae().alias("model_mae"),
            rmse().alias("model_rmse"),
            mae("last_high").alias("naive_mae"),
            rmse("last_high").alias("naive_rmse"),
            F.count_if(model_is_closer).alias("model_wins"),
        )
    )


def rise_ratios(predictions: DataFrame) -> DataFrame:
    """Return the predicted and actual highs as ratios to `last_high`, for rows that have one."""
    return with_last_high(predictions).select(
        "end_date",
        "ticker",
        "last_high",
        (F.col("predicted") / F.col("last_high")).alias("predicted_ratio"),
        (F.col("actual") / F.col("last_high")).alias("actual_ratio"),
    )


def top_picks(ratios: DataFrame, count: int = 5) -> DataFrame:
    """Select each day's top `count` tickers by predicted rise from the output of `rise_ratios`.

    Ratios are rounded to nine decimals for ranking, so floating-point noise does not break ties.
    """
    order_by = [F.round("predicted_ratio", 9).desc(), "ticker"]
    picks = top_n_per_group(ratios, ["end_date"], order_by, count, "pick_no")
    return picks.select("end_date", "pick_no", *ratios.columns[1:])


def backtest(ratios: DataFrame, count: int = 5) -> DataFrame:
    """Compare the mean daily rise of the top picks with an all-ticker benchmark, per month.

    Only `days` with more tickers than picks are included; `days_ahead` counts those on which the
    picks beat the benchmark. `ratios`, the output of `rise_ratios`, is scanned twice.
    """
    mean_ratio = F.avg("actual_ratio")
    pick_means = (
        top_picks(ratios, count).groupBy("end_date").agg(mean_ratio.alias("pick_ratio"))
    )
    benchmark = ratios.groupBy("end_date").agg(
        mean_ratio.alias("field_ratio"), F.count("*").alias("tickers")
    )
    daily_ratios = pick_means.join(
        benchmark.filter(F.col("tickers") > count), "end_date"
    )
    return daily_ratios.groupBy(year_month(F.col("end_date")).alias("pick_month")).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("pick_ratio") > F.col("field_ratio")).alias("days_ahead"),
        F.avg("pick_ratio").alias("pick_ratio"),
        F.avg("field_ratio").alias("field_ratio"),
    )


def largest_errors(predictions: DataFrame, count: int = 5) -> DataFrame:
    """Return each ticker's largest absolute errors, with the `zero_days` count of each window."""
    errors = predictions.select(
        "ticker",
        "end_date",
        "actual",
        "predicted",
        F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"),
        F.array_size(F.filter("stock_highs_30d", lambda high: high == 0)).alias(
            "zero_days"
        ),
    )
    order_by = [F.round("abs_error", 6).desc(), "end_date"]
    top_errors = top_n_per_group(errors, ["ticker"], order_by, count, "error_no")
    return top_errors.select("ticker", "error_no", *errors.columns[1:])


def error_bands(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate relative error percentiles per ticker, for use as a `band` around its forecasts."""
    relative_error = F.abs(
        F.try_divide(F.col("predicted") - F.col("actual"), F.col("actual"))
    )
    return estimate_percentiles(
        predictions.withColumn("band", relative_error), ["ticker"], "band", percentiles
    )


def run_feature_ablation(features: DataFrame, network: Network) -> DataFrame:
    """Compute `mse` and `mae` with each feature in turn replaced by its mean.

    `feature_no` 0 is the baseline with no feature replaced. The input is scanned twice: once for
    the means, and once to score all variants.
    """
    means = np.array(
        [row.mean for row in sorted(compute_feature_stats(features).collect())]
    )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, labels = (
                to_matrix(batch["features"], network.inputs),
                batch["label"].to_numpy(),
            )
            slices = row_slices(len(labels), network.hidden, CACHE_BLOCK_VALUES)
            outputs = np.hstack(
                [_ablated_outputs(network, matrix[rows], means) for rows in slices]
            )
            errors = np.abs(outputs - labels)
            yield pa.record_batch(
                {
                    "feature_no": np.arange(len(errors), dtype=np.int32),
                    "samples": np.full(len(errors), len(labels)),
                    "squared": (errors**2).sum(axis=1),
                    "absolute": errors.sum(axis=1),
                }
            )

    schema = "feature_no int, samples bigint, squared double, absolute double"
    partial_sums = features.select("features", "label").mapInArrow(
        compute_partial_sums, schema
    )
    return partial_sums.groupBy("feature_no").agg(
        (F.sum("squared") / F.sum("samples")).alias("mse"),
        (F.sum("absolute") / F.sum("samples")).alias("mae"),
    )


def _ablated_outputs(
    network: Network, features: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return one output row per variant. Ablation only shifts the first layer's pre-activations."""
    w1, b1, *_ = network.layers()
    weights, bias = network.readout()
    pre_activations = features @ w1.T + b1
    deltas = means - features
    ablated = (
        pre_activations + np.outer(deltas[:, i], w1[:, i])
        for i in range(network.inputs)
    )
    variants = itertools.chain([pre_activations], ablated)
    return np.array([np.maximum(variant, 0) @ weights + bias for variant in variants])
