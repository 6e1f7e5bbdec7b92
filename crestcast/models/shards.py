"""Shuffle training samples once into blocks that are reused in every round.

A block is a whole shard or a random split of a very large one. It is stored as one row per tile, a
small group of samples with similar magnitudes and sparsity patterns. Tiles omit all-zero features
and dictionary-encode the remaining values, which are mostly duplicates. Tiles in large blocks also
store their second moments.
"""

import datetime as dt
import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.draws import hash_randint
from crestcast.functions.vectors import to_matrix
from crestcast.models.network import (
    TILE_ROWS,
    compute_feature_bounds,
    get_active_inputs,
    compute_moments,
    build_input_matrix,
)
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.session import overridden
from crestcast.settings import SEED
from crestcast.sources.tables import create_small_df
from crestcast.sources.workspace import checkpoint

# Maximum samples and packed bytes a task holds during a round. A typical sample takes 100 bytes.
BLOCK_ROWS = 4_000_000
BLOCK_BYTES = 512 << 20

# When shards must be split, use much smaller blocks so the work spreads across a large cluster.
_SPLIT_GRANULARITY = 8
_MAX_SPLIT_ROWS = 100_000
_FULL_BLOCKS_PER_TASK = 4
# Python task startup costs about as much as one training round on this many samples.
_MIN_ROWS_PER_TASK = 16_000

# Rows per band (similar-magnitude samples sorted into tiles together), and the minimum worth sorting.
_BAND_ROWS = 16 * TILE_ROWS
_MIN_SORTED_ROWS = 4 * TILE_ROWS
# A sample counts as sparse if it lacks more than a few holidays' worth of commonly present features.
_COMMON_PATTERN_FRACTION = 0.8
_MAX_MISSING = 3

_TILE_SCHEMA = (
    "shard_no int, levels binary, codes binary, labels binary, days binary, bounds binary, "
    "moments binary"
)


class Tile(NamedTuple):
    """Samples from one shard, sorted by end date, with their feature `bounds`.

    `values` has one row per entry in `inputs`. All other features are 0.
    """

    inputs: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    days: np.ndarray
    bounds: np.ndarray

    @property
    def features(self) -> np.ndarray:
        """The dense feature matrix, with one row per sample."""
        features = np.zeros((len(self.labels), self.bounds.shape[1]))
        features[:, self.inputs[:-1]] = self.values[:-1].T
        return features

    def ending_before(self, cutoff: dt.date | None) -> Self:
        """Return the samples that end before `cutoff`, or all samples if it is None."""
        if cutoff is None:
            return self
        rows = slice(
            self.days.searchsorted(np.datetime64(cutoff, "D").astype(np.int32))
        )
        inputs, values, labels, days, bounds = self
        return Tile(inputs, values[:, rows], labels[rows], days[rows], bounds)


class PackedTile(NamedTuple):
    """A dictionary-encoded tile whose `codes` index into `levels`, in input-major order.

    `moments` is empty for tiles from small bands, whose samples vary too much for moments to help.
    """

    shard_no: int
    inputs: np.ndarray
    levels: pa.Array
    codes: pa.Array
    labels: np.ndarray
    days: np.ndarray
    bounds: np.ndarray
    moments: np.ndarray

    def pick(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded values and labels of the samples at `indices`."""
        codes = self._codes_by_input().take(indices, axis=1)
        return self.levels.to_numpy().take(codes), self.labels.take(indices)

    def blanking(self, positions: range) -> Self:
        """Return a tile with the features at `positions` set to 0."""
        if not positions:
            return self
        bounds = self.bounds.copy()
        keep = [idx not in positions for idx in self.inputs.tolist()]
        bounds[:, positions] = 0
        codes = pa.array(self._codes_by_input()[keep].ravel())
        moments = self.moments
        if moments.size:
            moments = moments[np.ix_([*keep, True], [*keep, True])]
        return self._replace(
            inputs=self.inputs[keep], codes=codes, bounds=bounds, moments=moments
        )

    def unpack(self) -> Tile:
        """Decode the tile, restoring the original values exactly."""
        values = pc.take(self.levels, self.codes, boundscheck=False).to_numpy()
        input_matrix = values.reshape(len(self.inputs), -1)
        return Tile(self.inputs, input_matrix, self.labels, self.days, self.bounds)

    def _codes_by_input(self) -> np.ndarray:
        return self.codes.to_numpy().reshape(len(self.inputs), -1)


@dataclass(frozen=True)
class Shards:
    """Sample blocks spread over `tasks` partitions, with the sample count of each non-empty shard.

    `in_one_piece` is True if every shard fits in a single block.
    """

    blocks: DataFrame
    sizes: dict[int, int]
    in_one_piece: bool
    tasks: int

    def only(self, shard_range: range) -> Self:
        """Filter to the shards whose numbers are in `shard_range`."""
        blocks = self.blocks.filter(
            F.col("shard_no").between(shard_range[0], shard_range[-1])
        )
        sizes = {
            shard_no: size
            for shard_no, size in self.sizes.items()
            if shard_no in shard_range
        }
        return replace(self, blocks=blocks, sizes=sizes)


@contextmanager
def packed(
    features: DataFrame, block_rows: int = BLOCK_ROWS, block_bytes: int = BLOCK_BYTES
) -> Iterator[Shards]:
    """Pack feature rows into blocks by `shard_no` and cache them until the context exits.

    Blocks are also checkpointed, so losing an executor only requires rereading its blocks instead
    of recomputing the samples. The input is scanned twice, first just to count the rows per shard.
    """
    spark = features.sparkSession
    sizes = dict(sorted(features.groupBy("shard_no").count().collect()))
    all_shards_fit = all(size <= block_rows for size in sizes.values())
    split_rows = (
        block_rows
        if all_shards_fit
        else min(block_rows / _SPLIT_GRANULARITY, _MAX_SPLIT_ROWS)
    )
    block_counts = [math.ceil(size / split_rows) for size in sizes.values()]
    layout_rows = zip(
        sizes, block_counts, itertools.accumulate(block_counts, initial=0), strict=False
    )
    layout_df = create_small_df(
        spark, layout_rows, "shard_no int, pieces int, first_block int"
    )
    block_no = F.col("first_block") + hash_randint(
        F.col("pieces"), "block", SEED, *SAMPLE_KEY
    )
    assigned_df = features.join(F.broadcast(layout_df), "shard_no").select(
        block_no.alias("block_no"), "shard_no", *SAMPLE_KEY, "features", "label"
    )
    # Hash partitioning on so few block numbers would cause skew and leave some cores idle.
    num_rows = sum(sizes.values())
    cores = spark.sparkContext.defaultParallelism
    parallelism = min(
        sum(block_counts), cores, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    tasks = max(1, parallelism, num_rows // (block_rows * _FULL_BLOCKS_PER_TASK))
    if all_shards_fit:
        # Assign round-robin, since a range of adjacent shards may be trained on its own.
        task_no = (F.col("block_no") % tasks).cast("int")
    else:
        # Assign contiguous blocks so that each task emits partial sums for only a few shards.
        task_no = (F.col("block_no").cast("bigint") * tasks / sum(block_counts)).cast(
            "int"
        )
    partitioned_df = assigned_df.withColumn("task_no", task_no).repartitionById(
        tasks, "task_no"
    )
    sorted_df = partitioned_df.withColumn(
        "magnitude", F.array_max("features")
    ).sortWithinPartitions("block_no", "magnitude", *SAMPLE_KEY)
    # The fixed sort order makes the block sums, and therefore training, deterministic.
    samples_df = sorted_df.select(
        "block_no", "shard_no", "end_date", "features", "label"
    )
    blocks = checkpoint(
        samples_df.mapInArrow(_build_tile_batches, _TILE_SCHEMA)
    ).persist()
    try:
        # Small Arrow batches fit in the CPU cache, which speeds up transferring tiles to Python.
        with overridden(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "1m"):
            yield Shards(
                blocks,
                sizes,
                all_shards_fit and _get_max_shard_bytes(blocks) <= block_bytes,
                tasks,
            )
    finally:
        blocks.unpersist()


def read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[PackedTile]:
    """Deserialize the tiles in a partition of `Shards.blocks`. A block's tiles are contiguous."""
    for batch in batches:
        for shard_no, *fields in zip(*batch.columns, strict=True):
            levels, codes, labels, days, bounds, moments = (
                field.as_buffer() for field in fields
            )
            values = np.frombuffer(levels)
            feature_bounds = np.frombuffer(bounds).reshape(2, -1)
            inputs = get_active_inputs(feature_bounds)
            yield PackedTile(
                shard_no.as_py(),
                inputs,
                pa.array(values),
                pa.array(np.frombuffer(codes, _get_code_dtype(len(values)))),
                np.frombuffer(labels),
                np.frombuffer(days, np.int32),
                feature_bounds,
                np.frombuffer(moments).reshape(-1, len(inputs) + 1),
            )


def _get_max_shard_bytes(blocks: DataFrame) -> int:
    size = F.sum(sum(F.octet_length(name) for name in blocks.columns[1:])).alias("size")
    return blocks.groupBy("shard_no").agg(size).agg(F.max("size")).first()[0] or 0


def _build_tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for band in _split_into_bands(batches):
        features = to_matrix(band["features"], width=len(band["features"][0]))
        labels = band["label"].to_numpy(zero_copy_only=False)
        days = band["end_date"].cast(pa.int32()).to_numpy()
        is_large = len(days) >= _MIN_SORTED_ROWS
        for group in _group_by_sparsity(features, days):
            for start in range(0, len(group), TILE_ROWS):
                rows = group[start : start + TILE_ROWS]
                rows = rows[days[rows].argsort(kind="stable")]
                tile_fields = _pack_tile(
                    features[rows], labels[rows], days[rows], is_large
                )
                yield pa.record_batch({"shard_no": band["shard_no"][:1]} | tile_fields)


def _split_into_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each block as bands of up to `_BAND_ROWS` rows, regardless of batch boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            size = sum(map(len, buffer))
            block_nos = batch["block_no"].to_numpy()
            if buffer and (
                size == _BAND_ROWS or buffer[0]["block_no"][0].as_py() != block_nos[0]
            ):
                yield pa.concat_batches(buffer)
                buffer, size = [], 0
            split_idx = min(
                _BAND_ROWS - size, block_nos.searchsorted(block_nos[0], "right")
            )
            buffer.append(batch[:split_idx])
            batch = batch[split_idx:]
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_sparsity(features: np.ndarray, days: np.ndarray) -> list[np.ndarray]:
    """Group and sort row indices so that adjacent rows have similar sparsity patterns.

    Windows ending on the same weekday share weekend gaps but differ in how many news slots they
    fill. Sparse windows, such as after a trading halt, activate different units and are grouped
    separately.
    """
    if len(days) < _MIN_SORTED_ROWS:
        return [np.arange(len(days))]
    nonzero = features != 0
    weekdays = days % 7
    is_sparse = np.zeros(len(days), bool)
    groups = []
    for weekday in np.unique(weekdays):
        rows = np.flatnonzero(weekdays == weekday)
        filled = nonzero[rows]
        fill_rates = filled.mean(axis=0)
        is_sparse[rows] = (~filled[:, fill_rates > _COMMON_PATTERN_FRACTION]).sum(
            axis=1
        ) > _MAX_MISSING
        by_rarest_feature = rows[
            np.where(filled, fill_rates, 1).min(axis=1).argsort(kind="stable")
        ]
        groups.append(by_rarest_feature[~is_sparse[by_rarest_feature]])
    return [*groups, np.flatnonzero(is_sparse)]


def _pack_tile(
    features: np.ndarray, labels: np.ndarray, days: np.ndarray, with_moments: bool
) -> dict[str, list[bytes]]:
    bounds = compute_feature_bounds(features)
    input_matrix = build_input_matrix(features, get_active_inputs(bounds))
    encoded = pc.dictionary_encode(input_matrix.ravel())
    levels = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(_get_code_dtype(len(levels)))
    fields = {
        "levels": levels,
        "codes": codes,
        "labels": labels,
        "days": days,
        "bounds": bounds,
    }
    fields["moments"] = (
        compute_moments(input_matrix, labels) if with_moments else np.empty(0)
    )
    return {name: [values.tobytes()] for name, values in fields.items()}


def _get_code_dtype(cardinality: int) -> type:
    return np.uint16 if cardinality <= 1 << 16 else np.uint32
