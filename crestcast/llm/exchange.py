"""Exchange clustering of words into classes (Kneser and Ney, 1993).

Each word in turn is reassigned to the class that maximizes the class bigram likelihood of the
corpus. Scoring a move only requires the word's counts before and after each class. Words are
partitioned into blocks with their bigrams, and tasks reassign a subset of each block's words before
the global counts are recomputed (Uszkoreit and Brants, 2008).

Class assignments are stored in a DataFrame. Those of the lowest word ids are broadcast, and the
rest are joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches
from crestcast.llm.corpus import stored
from crestcast.session import get_shuffle_partitions

_UPDATE_GROUPS = 2
_PAIRS_PER_BATCH = 1 << 19


def exchange_classes(
    bigrams: DataFrame,
    vocab_size: int,
    num_broadcast: int,
    num_classes: int,
    num_passes: int,
    pairs_per_block: int,
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Cluster words into classes and return the assignment with the highest likelihood found.

    Returns the classes of the first `num_broadcast` words, a DataFrame with the class (`home`) of
    each remaining word (`unit`), and the class bigram count matrix.

    `bigrams` has the `count` of each `pair`, encoded as `first * vocab_size + second`. Word 0 marks
    the end of a text and is the only member of class 0.
    """
    blocks = _partition_bigrams(
        bigrams, vocab_size, num_broadcast, 1 + bigrams.count() // pairs_per_block
    )
    assignments = np.concatenate(
        [[0], 1 + np.arange(num_broadcast - 1) % (num_classes - 1)]
    )
    tail_df = bigrams.sparkSession.range(num_broadcast, vocab_size).toDF("unit")
    tail_df = tail_df.withColumn("home", 1 + (F.col("unit") - 1) % (num_classes - 1))
    best = (-np.inf, assignments, tail_df, None)
    for step in range(num_passes * _UPDATE_GROUPS + 1):
        enriched_df = blocks.withColumn("homes", F.array().cast("array<array<bigint>>"))
        if vocab_size > num_broadcast:
            lookup_df = blocks.select(
                "block", F.explode("unlisted").alias("unit")
            ).join(tail_df, "unit")
            class_ids = F.sort_array(F.collect_list(F.array("unit", "home"))).alias(
                "homes"
            )
            enriched_df = blocks.join(
                lookup_df.groupBy("block").agg(class_ids), "block", "left"
            )
        profiles = stored(
            _neighbour_counts(enriched_df, vocab_size, assignments, num_classes),
            "word-profiles",
        )
        class_bigrams = np.zeros((num_classes, num_classes))
        cell_counts = profiles.select(F.posexplode("cells")).groupBy("pos").sum("col")
        for cell, count in cell_counts.collect():
            class_bigrams.flat[cell] = count
        # Parallel reassignments use stale counts, so a step can lower the likelihood.
        if (likelihood := log_likelihood(class_bigrams)) > best[0]:
            best = (likelihood, assignments.copy(), tail_df, class_bigrams)
        if step < num_passes * _UPDATE_GROUPS:
            updated_df = stored(
                _reassign_classes(profiles, class_bigrams, step % _UPDATE_GROUPS),
                "word-classes",
            )
            head_df, tail_df = updated_df.filter(
                f"unit < {num_broadcast}"
            ), updated_df.filter(f"unit >= {num_broadcast}")
            word_ids, class_ids = (
                column.to_numpy() for column in head_df.toArrow().columns
            )
            assignments[word_ids] = class_ids
    return best[1:]


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return (
        _x_log_x(class_bigrams).sum()
        - _x_log_x(class_bigrams.sum(0)).sum()
        - _x_log_x(class_bigrams.sum(1)).sum()
    )


def reassign_word(
    class_bigrams: np.ndarray,
    old_class: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> int:
    """Move a word to its best class, updating `class_bigrams` in place, and return that class.

    `following` and `preceding` count the word's neighbours by class, and `self_loops` counts how
    often it follows itself.
    """
    self_counts = np.where(np.arange(len(class_bigrams)) == old_class, self_loops, 0)
    following, preceding = following - self_counts, preceding - self_counts

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * following
        class_bigrams[:, class_id] += sign * preceding
        class_bigrams[class_id, class_id] += sign * self_loops

    update_counts(old_class, -1)
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    cell_gains = (
        _x_log_x(class_bigrams + following)
        - baseline
        + _x_log_x(class_bigrams.T + preceding)
        - baseline.T
    )
    diagonal_gains = _x_log_x(diagonal + following + preceding + self_loops) - _x_log_x(
        diagonal
    )
    class_counts = class_bigrams.sum(axis=1) + preceding
    word_count = following.sum() + self_loops
    size_penalty = 2 * (_x_log_x(class_counts + word_count) - _x_log_x(class_counts))
    gains = (
        cell_gains.sum(axis=1) - cell_gains.diagonal() + diagonal_gains - size_penalty
    )
    new_class = 1 + int(gains[1:].argmax())
    update_counts(new_class, 1)
    return new_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _compress_array(values: np.ndarray) -> bytes:
    data = np.asarray(values, np.int64).tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress_array(data: bytes, num_rows: int) -> np.ndarray:
    decompressed = pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")
    return np.frombuffer(decompressed, np.int64).reshape(num_rows, -1)


def _iter_blocks(batches: Batches) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _partition_bigrams(
    bigrams: DataFrame, vocab_size: int, num_broadcast: int, num_blocks: int
) -> DataFrame:
    """Partition bigrams by word into blocks of compressed `edges`.

    Each edge is packed as `(2 * word + side) * vocab_size + neighbour` and delta-encoded.
    `unlisted` holds the words in those edges whose classes are not broadcast.
    """

    def encode_chunks(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        pairs, counts = (
            column.to_numpy() for column in pa.concat_batches(buffer).columns
        )
        first, second = np.divmod(pairs, vocab_size)
        edges = np.append(
            2 * first * vocab_size + second, (2 * second + 1) * vocab_size + first
        )
        edge_blocks = np.append(first, second) // _UPDATE_GROUPS % num_blocks
        order = np.lexsort((edges, edge_blocks))
        block_ids, starts = np.unique(edge_blocks[order], return_index=True)
        compressed = [
            _compress_array(
                [np.diff(edges[indices], prepend=0), counts.take(indices, mode="wrap")]
            )
            for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch({"block": block_ids, "edges": compressed})

    def partition_edges(batches: Batches) -> Batches:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= _PAIRS_PER_BATCH:
                yield encode_chunks(buffer)
                buffer = []
        if buffer:
            yield encode_chunks(buffer)

    def merge_chunks(batches: Batches) -> Batches:
        for row in _iter_blocks(batches):
            chunks = (_decompress_array(chunk, 2) for chunk in row["pieces"])
            edges, counts = np.hstack(
                [[deltas.cumsum(), counts] for deltas, counts in chunks]
            )
            order = edges.argsort()
            word_ids = np.append(edges // (2 * vocab_size), edges % vocab_size)
            compressed = _compress_array(
                [np.diff(edges[order], prepend=0), counts[order]]
            )
            tail_ids = np.unique(word_ids[word_ids >= num_broadcast])
            yield pa.record_batch(
                {"block": [row["block"]], "edges": [compressed], "unlisted": [tail_ids]}
            )

    chunks_df = bigrams.select("pair", "count").mapInArrow(
        partition_edges, "block bigint, edges binary"
    )
    by_block = chunks_df.repartition(
        get_shuffle_partitions(bigrams.sparkSession), "block"
    ).groupBy("block")
    grouped_df = by_block.agg(F.collect_list("edges").alias("pieces"))
    schema = "block bigint, edges binary, unlisted array<bigint>"
    return stored(grouped_df.mapInArrow(merge_chunks, schema), "word-blocks")


def _neighbour_counts(
    blocks: DataFrame, vocab_size: int, assignments: np.ndarray, num_classes: int
) -> DataFrame:
    """Compute each block's partial class bigram counts (`cells`) and word `profiles`.

    A profile holds the word id, its class, and how often it is followed by each class, preceded by
    each class, and followed by itself.
    """
    assignments_bc = blocks.sparkSession.sparkContext.broadcast(assignments)

    def lookup_classes(word_ids: np.ndarray, tail_lookup: np.ndarray) -> np.ndarray:
        class_ids = assignments_bc.value.take(word_ids, mode="clip")
        is_tail = word_ids >= len(assignments_bc.value)
        class_ids[is_tail] = tail_lookup[
            np.searchsorted(tail_lookup[:, 0], word_ids[is_tail]), 1
        ]
        return class_ids

    def aggregate_counts(batches: Batches) -> Batches:
        for row in _iter_blocks(batches):
            tail_lookup = np.array(row["homes"] or [], np.int64).reshape(-1, 2)
            deltas, counts = _decompress_array(row["edges"], 2)
            word_sides, neighbours = np.divmod(deltas.cumsum(), vocab_size)
            is_first = np.diff(word_sides >> 1, prepend=-1) > 0
            word_ids = word_sides[is_first] >> 1
            word_idx = is_first.cumsum() - 1
            is_self_loop = word_sides == 2 * neighbours
            feature_idx = (word_sides & 1) * num_classes + lookup_classes(
                neighbours, tail_lookup
            )
            sums = np.zeros((2 * num_classes + 1, len(word_ids)), np.int64)
            np.add.at(sums.ravel(), feature_idx * len(word_ids) + word_idx, counts)
            sums[-1, word_idx[is_self_loop]] = counts[is_self_loop]
            class_ids = lookup_classes(word_ids, tail_lookup)
            class_bigrams = np.zeros((num_classes, num_classes), np.int64)
            np.add.at(class_bigrams, class_ids, sums[:num_classes].T)
            profiles = _compress_array(np.vstack([word_ids, class_ids, sums]))
            yield pa.record_batch(
                {"cells": [class_bigrams.ravel()], "profiles": [profiles]}
            )

    schema = "cells array<bigint>, profiles binary"
    return blocks.select("edges", "homes").mapInArrow(aggregate_counts, schema)


def _reassign_classes(
    profiles: DataFrame, class_bigrams: np.ndarray, update_group: int
) -> DataFrame:
    """Reassign the words in one update group and return the class (`home`) of every `unit`."""

    def reassign_blocks(batches: Batches) -> Batches:
        for row in _iter_blocks(batches):
            decoded = _decompress_array(row["profiles"], 2 * len(class_bigrams) + 3)
            local_bigrams = class_bigrams.copy()
            word_ids = decoded[0]
            class_ids = decoded[1].copy()
            self_loops = decoded[-1]
            following, preceding = np.hsplit(decoded[2:-1].T, 2)
            for i in np.flatnonzero(
                (word_ids > 0) & ((word_ids - 1) % _UPDATE_GROUPS == update_group)
            ):
                class_ids[i] = reassign_word(
                    local_bigrams,
                    class_ids[i],
                    following[i],
                    preceding[i],
                    self_loops[i],
                )
            yield pa.record_batch({"unit": word_ids, "home": class_ids})

    repartitioned_df = profiles.select("profiles").repartition(
        get_shuffle_partitions(profiles.sparkSession)
    )
    return repartitioned_df.mapInArrow(reassign_blocks, "unit bigint, home bigint")
