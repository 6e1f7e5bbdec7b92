"""Utilities for iterating over a task's Arrow batches with bounded memory."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Sized so that arrays derived from one chunk of text fit in the CPU cache.
_DEFAULT_CHUNK_BYTES = 1 << 18
_MAX_BUFFERED_KEYS = 1 << 22
_ROWS_PER_BATCH = 128


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as Python dicts, materializing only a small slice at a time."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into small Arrow record batches."""
    for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def text_slices(
    texts: pa.Array, chunk_bytes: int = _DEFAULT_CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each exceeding `chunk_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    return itertools.starmap(
        slice, itertools.pairwise([*boundaries.tolist(), len(texts)])
    )


def rebatch_by_text_size(
    batches: Batches, chunk_bytes: int = _DEFAULT_CHUNK_BYTES
) -> Batches:
    """Split batches into smaller ones based on the byte size of the `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key_col: str) -> Batches:
    """Rebatch so that all rows with the same key are in one batch.

    The rows for each key must be contiguous and bounded in number.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or (
            pending and pending[-1][key_col][-1].as_py() != keys[-1]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def partial_key_counts(key_arrays: Iterable[np.ndarray], key_col: str) -> Batches:
    """Yield a partial `count` per distinct key, aggregating a few million keys at a time."""
    buffer, num_buffered = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        num_buffered += len(keys)
        if num_buffered >= _MAX_BUFFERED_KEYS:
            yield _count_keys(buffer, key_col)
            buffer, num_buffered = [], 0
    if buffer:
        yield _count_keys(buffer, key_col)


def _count_keys(keys: list[np.ndarray], name: str) -> pa.RecordBatch:
    return pa.record_batch(
        [*np.unique(np.concatenate(keys), return_counts=True)], [name, "count"]
    )
