"""Aggregate vectors by key across partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]
KeyedVectors = Iterable[tuple[int, np.ndarray]]

# Collect partial sums directly for up to this many tasks; above that, reduce them by key first.
_MAX_COLLECT_TASKS = 32
_SUMS_SCHEMA = "key bigint, vector binary"


def sum_vectors(
    df: DataFrame,
    map_partition: Callable[[Batches], KeyedVectors],
    tasks: int | None = None,
) -> dict[int, np.ndarray]:
    """Apply `map_partition` to each partition and sum the resulting vectors by key.

    Key cardinality and vector length must be bounded. Each task emits one vector per key, and the
    data collected to the driver stays bounded as `tasks` grows. Partial sums are added in byte-wise
    sort order, so floating-point results do not depend on task completion order.
    """
    partial_sums = df.mapInArrow(
        lambda batches: _serialize_partial_sums(map_partition(batches)), _SUMS_SCHEMA
    )
    if tasks is None or tasks > _MAX_COLLECT_TASKS:
        by_key = partial_sums.repartition("key").sortWithinPartitions("key", "vector")
        partial_sums = by_key.mapInArrow(
            lambda batches: _serialize_partial_sums(_deserialize_vectors(batches)),
            _SUMS_SCHEMA,
        )
    return _sum_by_key(
        (key, np.frombuffer(vector)) for key, vector in sorted(partial_sums.collect())
    )


def _sum_by_key(keyed_vectors: KeyedVectors) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, vector in keyed_vectors:
        totals[key] = totals.get(key, 0.0) + vector
    return totals


def _serialize_partial_sums(keyed_vectors: KeyedVectors) -> Iterator[pa.RecordBatch]:
    if totals := _sum_by_key(keyed_vectors):
        vectors = [total.tobytes() for total in totals.values()]
        yield pa.record_batch({"key": [*totals], "vector": vectors})


def _deserialize_vectors(batches: Batches) -> KeyedVectors:
    for batch in batches:
        for key, vector in zip(*batch.columns, strict=True):
            yield key.as_py(), np.frombuffer(vector.as_buffer())
