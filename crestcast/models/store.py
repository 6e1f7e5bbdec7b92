"""Save and load networks as table rows with `model_name` and `weights` columns.

Rows without `input_width` and `hidden_width` use the default network shape.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crestcast.models.network import HIDDEN_WIDTH, Network
from crestcast.settings import DEFAULT_SPEC
from crestcast.sources import filesystem
from crestcast.sources.parquet import is_complete, read_table, write_table


def find_network(models: DataFrame, name: str) -> Network:
    """Look up a network by name. Raise if it is missing, duplicated or has invalid weights."""
    rows = models.filter(F.col("model_name") == name).take(2)
    if len(rows) != 1:
        raise LookupError(
            f"the model {name!r} is {'stored twice' if rows else 'missing'}"
        )
    return _network_from_row(rows[0])


def iter_networks(models: DataFrame) -> Iterator[tuple[str, Network]]:
    """Iterate over all (name, network) pairs, fetching one partition at a time."""
    return (
        (row.model_name, _network_from_row(row)) for row in models.toLocalIterator()
    )


def network_to_df(
    spark: SparkSession, network: Network, name: str, **metadata: object
) -> DataFrame:
    """Convert a network to a single-row DataFrame, with `metadata` as extra columns."""
    shape = {"input_width": network.inputs, "hidden_width": network.hidden}
    row = {"model_name": name, "weights": network.weights, **shape, **metadata}
    return spark.createDataFrame(pa.Table.from_pylist([row]))


def save_network(
    spark: SparkSession,
    network: Network,
    path: str,
    name: str = "trained",
    **metadata: object,
) -> DataFrame:
    """Write a network and its metadata to `path` and return the saved row as a DataFrame."""
    return write_table(network_to_df(spark, network, name, **metadata), path)


def load_network(spark: SparkSession, path: str, name: str = "trained") -> Network:
    """Load the named network from the table at `path`."""
    return find_network(read_table(spark, path), name)


def explode_weights(model: DataFrame) -> DataFrame:
    """Explode a model's weights into rows of `weight_no` (1-based) and `weight`."""
    weights = model.select(F.posexplode("weights").alias("position", "weight"))
    return weights.select((F.col("position") + 1).alias("weight_no"), "weight")


class TrainingRound(NamedTuple):
    """A round's averaged network and its loss rows (`shard_no`, `step_no`, `samples`, `loss`)."""

    round_no: int
    network: Network
    losses: np.ndarray


class RoundLog:
    """Checkpoints the weights and losses of a training run, with one Parquet folder per round."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, round_no: int) -> str:
        """Return the checkpoint path for a round."""
        return f"{self.folder}/round-{round_no:06d}"

    def save(self, training_round: TrainingRound) -> None:
        """Save a round, overwriting any incomplete write."""
        metadata = {
            "round_no": training_round.round_no,
            "losses": training_round.losses.ravel(),
        }
        save_network(
            self.spark,
            training_round.network,
            self.path(training_round.round_no),
            **metadata,
        )

    def load(self, up_to: int) -> list[TrainingRound]:
        """Load the fully written rounds through `up_to` (inclusive), sorted by round number."""
        names = filesystem.list_names(self.spark, self.folder)
        round_nos = [
            int(name[-6:]) for name in names if re.fullmatch(r"round-\d{6}", name)
        ]
        paths = [self.path(round_no) for round_no in round_nos if round_no <= up_to]
        complete_paths = [path for path in paths if is_complete(self.spark, path)]
        rows = (
            self.spark.read.parquet(*complete_paths).collect() if complete_paths else []
        )
        rounds = (
            TrainingRound(
                row.round_no, _network_from_row(row), np.reshape(row.losses, (-1, 4))
            )
            for row in rows
        )
        return sorted(rounds)


def _network_from_row(row: Row) -> Network:
    fields = row.asDict()
    weights = np.array(row.weights or [], dtype=float)
    inputs = fields.get("input_width") or DEFAULT_SPEC.width
    try:
        if not np.isfinite(weights).all():
            raise ValueError("some of its weights are null or not finite")
        return Network(weights, inputs, fields.get("hidden_width") or HIDDEN_WIDTH)
    except ValueError as exc:
        raise ValueError(f"the model {row.model_name!r} is unusable: {exc}") from None
