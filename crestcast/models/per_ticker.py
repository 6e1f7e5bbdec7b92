"""Train and apply a separate network for each ticker.

A ticker has at most one sample per calendar day (about 15 MB per century), so its data fits in one
task. The model table grows with the number of tickers and is never collected or broadcast.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from crestcast.functions.vectors import to_matrix, to_vectors
from crestcast.models.network import Network, fit_full_batch
from crestcast.operators.prices import repartition_by_ticker
from crestcast.settings import DEFAULT_SCHEDULE


def fit_per_ticker(
    features: DataFrame,
    initial_network: Network,
    steps: int = 100,
    learning_rate: float = DEFAULT_SCHEDULE.learning_rate,
) -> DataFrame:
    """Return the `weights` for each `ticker` after `steps` full-batch Adam steps on its rows."""

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("end_date")
        matrix = to_matrix(group["features"], initial_network.inputs)
        labels = group["label"].to_numpy()
        weights = fit_full_batch(
            initial_network, matrix, labels, steps, learning_rate
        ).network.weights
        return pa.table(
            {"ticker": group["ticker"][:1], "weights": to_vectors(weights[None])}
        )

    train_df = repartition_by_ticker(
        features.select("ticker", "end_date", "features", "label")
    )
    return train_df.groupBy("ticker").applyInArrow(
        fit_group, "ticker string, weights array<double>"
    )


def predict_per_ticker(
    features: DataFrame, models: DataFrame, template: Network
) -> DataFrame:
    """Add `predicted` from each ticker's model, rename `label` to `actual` and drop `features`.

    All models must have the same shape as `template`. Tickers without a model get null predictions.
    """

    def predict_group(group: pa.Table, model: pa.Table) -> pa.Table:
        predicted = pa.nulls(len(group), pa.float64())
        if len(model):
            network = template.with_weights(
                to_matrix(model["weights"], template.weights.size)[0]
            )
            predicted = pa.array(
                network.predict(to_matrix(group["features"], template.inputs))
            )
        return group.drop_columns("features").append_column("predicted", predicted)

    passthrough_cols = [
        name for name in features.columns if name not in ("features", "label")
    ]
    input_df = features.select(
        *passthrough_cols, features["label"].alias("actual"), "features"
    )
    schema_fields = [
        f"`{name}` {dtype}" for name, dtype in input_df.drop("features").dtypes
    ]
    cogrouped = input_df.groupBy("ticker").cogroup(
        models.select("ticker", "weights").groupBy("ticker")
    )
    return cogrouped.applyInArrow(
        predict_group, ", ".join([*schema_fields, "predicted double"])
    )
