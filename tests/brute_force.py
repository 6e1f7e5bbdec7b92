"""A single-process, layer-by-layer reference implementation of the network and its training."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect samples into a pandas DataFrame sorted by ticker and end date."""
    return (
        df.toArrow().to_pandas().sort_values(["ticker", "end_date"], ignore_index=True)
    )


def to_matrix(rows: pd.DataFrame, column: str = "features") -> np.ndarray:
    return np.stack(rows[column].to_list())


def forward(weights: np.ndarray, features: np.ndarray, hidden: int = 50) -> np.ndarray:
    w1, b1, w2, b2, w3, b3 = _unpack_layers(weights, features.shape[1], hidden)
    return (np.maximum(features @ w1.T + b1, 0) @ w2.T + b2) @ w3 + b3


def gradient(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 50
):
    w1, b1, w2, b2, w3, b3 = _unpack_layers(weights, features.shape[1], hidden)
    h1 = np.maximum(features @ w1.T + b1, 0)
    h2 = h1 @ w2.T + b2
    grad_output = 2 * (h2 @ w3 + b3 - labels) / len(labels)
    grad_h2 = np.outer(grad_output, w3)
    grad_z1 = (grad_h2 @ w2) * (h1 > 0)
    grads = [grad_z1.T @ features, grad_z1.sum(0), grad_h2.T @ h1, grad_h2.sum(0)]
    return np.hstack([*map(np.ravel, grads), grad_output @ h2, grad_output.sum()])


def train_adam(
    weights: np.ndarray,
    rows: pd.DataFrame,
    steps: int,
    rate: float = 0.01,
    hidden: int = 50,
):
    """Run Adam and return the final weights and the loss before the last update."""
    features = to_matrix(rows)
    labels = rows.label.to_numpy()
    m, v, loss = 0, 0, None
    for t in range(1, steps + 1):
        loss = np.mean((forward(weights, features, hidden) - labels) ** 2)
        g = gradient(weights, features, labels, hidden)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        weights = weights - rate * (m / (1 - 0.9**t)) / (
            np.sqrt(v / (1 - 0.999**t)) + 1e-8
        )
    return weights, loss


def train(
    weights: np.ndarray, rows: pd.DataFrame, rounds: int, steps: int = 5, **kwargs
):
    """Run Adam on each `shard_no`, average the weights every round, and return the result."""
    for _ in range(rounds):
        shard_weights = [
            train_adam(weights, shard, steps, **kwargs)[0]
            for _, shard in rows.groupby("shard_no")
        ]
        weights = np.mean(shard_weights, axis=0)
    return weights


def compute_residuals(
    weights: np.ndarray, rows: pd.DataFrame, hidden: int = 50
) -> np.ndarray:
    return forward(weights, to_matrix(rows), hidden) - rows.label.to_numpy()


def r2(actual, predicted) -> float:
    return 1 - np.mean((predicted - actual) ** 2) / np.var(actual)


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs."""
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2


def _unpack_layers(weights: np.ndarray, input_dim: int, hidden: int):
    remaining = weights
    for shape in [
        (hidden, input_dim),
        (hidden,),
        (hidden, hidden),
        (hidden,),
        (hidden,),
        (1,),
    ]:
        layer, remaining = np.split(remaining, [np.prod(shape)])
        yield layer.reshape(shape)
