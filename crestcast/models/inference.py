"""Batch inference on feature rows. Weights are sent to the executors, which avoids a shuffle."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.functions.vectors import to_matrix, to_vectors
from crestcast.models.network import Network
from crestcast.models.sums import KeyedVectors, sum_vectors
from crestcast.operators.features import assemble_feature_vectors
from crestcast.operators.prices import DAY_KEY
from crestcast.operators.ranking import number_rows
from crestcast.operators.samples import SAMPLE_KEY, build_samples, build_latest_samples
from crestcast.settings import DEFAULT_SPEC, SampleSpec


def prediction_column(network: Network) -> Column:
    """Return a column with the network's prediction for `features`."""

    @F.arrow_udf("double")
    def predict_batch(features: pa.Array) -> pa.Array:
        return pa.array(network.predict(to_matrix(features, network.inputs)))

    return predict_batch("features")


def prediction_array_column(networks: Sequence[Network]) -> Column:
    """Return an array column with each network's prediction for `features`."""

    @F.arrow_udf("array<double>")
    def predict_batch(features: pa.Array) -> pa.Array:
        predictions = np.empty((len(features), len(networks)))
        for i, network in enumerate(networks):
            predictions[:, i] = network.predict(to_matrix(features, network.inputs))
        return to_vectors(predictions)

    return predict_batch("features")


def predict(features: DataFrame, network: Network) -> DataFrame:
    """Replace `label` and `features` with `actual` and `predicted`, keeping the other columns."""
    other_cols = [
        name for name in features.columns if name not in ("features", "label")
    ]
    actual = F.col("label").alias("actual")
    return features.select(
        *other_cols, actual, prediction_column(network).alias("predicted")
    )


def mean_squared_errors(
    features: DataFrame, networks: Sequence[Network]
) -> list[float | None]:
    """Compute each network's MSE in a single scan. Every value is None if `features` is empty."""

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for batch in batches:
            matrix, labels = (
                to_matrix(batch[0], networks[0].inputs),
                batch[1].to_numpy(),
            )
            squared_errors = [
                network.squared_error(matrix, labels) for network in networks
            ]
            yield 0, np.append(squared_errors, len(labels))

    sums = (
        sum_vectors(features.select("features", "label"), compute_partial_sums)
        if networks
        else {}
    )
    return (sums[0][:-1] / sums[0][-1]).tolist() if sums else [None] * len(networks)


def to_chart_series(predictions: DataFrame) -> DataFrame:
    """Return the actual and predicted series with a `sample_index` ordered by ticker and date.

    The sort samples its input first, so pass stored predictions to avoid recomputing a costly plan.
    """
    columns = [*SAMPLE_KEY, "actual", "predicted"]
    indexed, _ = number_rows(predictions.select(*columns), SAMPLE_KEY, "sample_index")
    return indexed.select("sample_index", *columns)


def forecast_next(
    daily_prices: DataFrame,
    headlines: DataFrame,
    network: Network,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Predict each ticker's high for the `forecast_date` after the end of its series."""
    latest_samples = build_latest_samples(daily_prices, headlines, spec)
    return assemble_feature_vectors(
        latest_samples, spec, keep=["news_sentiment_5d"]
    ).select(
        *SAMPLE_KEY,
        F.date_add("end_date", spec.horizon).alias("forecast_date"),
        F.array_size("news_sentiment_5d").alias("news_items"),
        prediction_column(network).alias("predicted"),
    )


def forecast_horizon(
    daily_prices: DataFrame,
    headlines: DataFrame,
    network: Network,
    days: int = 7,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Forecast the weekday highs over the next `days` days from every sample and latest window.

    Forecasting is recursive: each prediction, or 0 on a weekend, is appended to the sliding window
    of highs for the next step, while the news features stay fixed. `actual` is null for days with
    no high. Both input tables are scanned twice.
    """
    if spec.horizon != 1:
        raise ValueError(
            "only a model of the very next day can be fed its own forecasts"
        )

    @F.arrow_udf("array<double>")
    def forecast_batch(features: pa.Array, weekdays: pa.Array) -> pa.Array:
        inputs = to_matrix(features, network.inputs).copy()
        highs = inputs[:, : spec.length]
        predictions = np.empty((len(inputs), days))
        for step in range(days):
            is_weekday = (weekdays.to_numpy() + step + 1) % 7 < 5
            predictions[:, step] = np.where(is_weekday, network.predict(inputs), 0)
            highs[:] = np.column_stack([highs[:, 1:], predictions[:, step]])
            inputs[:, -1] = highs.var(axis=1, ddof=1)
        return to_vectors(predictions)

    samples = build_samples(daily_prices, headlines, spec).union(
        build_latest_samples(daily_prices, headlines, spec)
    )
    forecast_paths = assemble_feature_vectors(samples, spec).withColumn(
        "path", forecast_batch("features", F.weekday("end_date"))
    )
    steps = forecast_paths.select(
        *SAMPLE_KEY, F.posexplode("path").alias("position", "predicted")
    )
    days_ahead = F.col("position") + 1
    forecast_date = F.date_add("end_date", days_ahead).alias("forecast_date")
    forecasts = steps.select(
        *SAMPLE_KEY, days_ahead.alias("days_ahead"), forecast_date, "predicted"
    )
    join_keys = ["ticker", "forecast_date"]
    actuals = (
        daily_prices.filter("high <> 0")
        .select(*DAY_KEY, "high")
        .toDF(*join_keys, "actual")
    )
    weekday_forecasts = forecasts.filter(F.weekday("forecast_date") < 5)
    return weekday_forecasts.join(actuals, join_keys, "left").select(
        *forecasts.columns, "actual"
    )
