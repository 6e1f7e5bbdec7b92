"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at the 1 positions of a mask, so words at the 0 positions may differ.
Document seeds are joined to benchmark seeds, and each hit is verified against its context words.

An item overlaps a document if an ungapped alignment matches at least 12 of 16 consecutive words.
An item shorter than 16 words must match three quarters of its words and at least 8. Items shorter
than 8 words never match, since such phrases occur by chance. Case and punctuation are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches, rebatch_by_text_size
from crestcast.llm.bloom import build_bloom_filter, probe_bloom_filter
from crestcast.llm.corpus import stored, select_texts
from crestcast.llm.words import split_on_punctuation
from crestcast.operators.joins import MAX_BROADCAST_BYTES, broadcast_or_salted_join

WINDOW = 16
MIN_MATCH_RATIO = 0.75
MIN_MATCHING_WORDS = 8
# For any placement of mismatches in an overlap, at least one of these masks avoids them all.
SEED_MASKS = ("111011", "1001111", "110010101", "1110000101")

# Word offsets, relative to the start of a seed, covering every window that contains the seed.
_CONTEXT_OFFSETS = np.arange(min(map(len, SEED_MASKS)) - WINDOW, WINDOW)
_BYTES_PER_SEED = 4 * len(_CONTEXT_OFFSETS) + 64
_SEEDS_PER_BATCH = 1 << 15


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per overlapping (`doc_id`, `item_id`) pair.

    `equal_words` is the maximum number of matching words in one window. The verified seeds span
    word offsets `first_word` up to `end_word` of the document. Null and empty texts never match.
    Rows with a duplicate or null id are searched separately and aggregated in the result.

    The corpus is not shuffled: a Bloom filter of the benchmark seeds prefilters the join input to
    likely hits. The join is a broadcast join if the seeds fit, and a salted join otherwise.
    """
    item_seeds = _extract_seeds(select_texts(benchmark, "item_id"))
    items = item_seeds.select(
        "item_id", "seed", "words", F.col("around").alias("in_item")
    )
    items = stored(items, "benchmark-seeds")
    n_seeds = items.count()
    hits = _extract_seeds(
        select_texts(docs), build_bloom_filter(items, "seed", n_seeds)
    ).drop("words")
    n_bytes = n_seeds * _BYTES_PER_SEED
    if n_bytes > max_broadcast_bytes:
        hits = stored(hits, "seed-hits")
    joined = broadcast_or_salted_join(
        hits, items, ["seed"], "inner", n_bytes, max_broadcast_bytes
    )
    scored = joined.withColumn(
        "equal", _max_window_matches(F.col("around"), F.col("in_item"))
    )
    threshold = F.greatest(
        F.ceil(F.least("words", F.lit(WINDOW)) * MIN_MATCH_RATIO),
        F.lit(MIN_MATCHING_WORDS),
    )
    is_overlap = F.col("equal") >= threshold
    overlaps = scored.groupBy("doc_id", "item_id").agg(
        F.max(F.when(is_overlap, F.col("equal"))).alias("equal_words"),
        F.min(F.when(is_overlap, F.col("start"))).alias("first_word"),
        F.max(F.when(is_overlap, F.col("end"))).alias("end_word"),
    )
    return overlaps.dropna(subset="equal_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that overlap the benchmark, keeping all columns and clean rows with the same id."""
    row_hash = F.xxhash64(docs["doc_id"], docs["text"])
    overlaps = find_overlaps(docs.select(row_hash.alias("doc_id"), "text"), benchmark)
    leaked = stored(overlaps.select("doc_id").distinct(), "contaminated")
    is_small = 16 * leaked.count() <= MAX_BROADCAST_BYTES
    return docs.join(
        F.broadcast(leaked) if is_small else leaked, row_hash == leaked.doc_id, "anti"
    )


def _extract_seeds(texts: DataFrame, bloom: Broadcast | None = None) -> DataFrame:
    """Extract seeds and their hashed context from keyed texts, with an optional Bloom prefilter."""
    key_col = texts.columns[0]

    def generate_seeds(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = split_on_punctuation(batch["text"])
            hashes = words.hashes()
            seeds = [_masked_hashes(hashes, mask) for mask in SEED_MASKS]
            indices = [
                probe_bloom_filter(bloom.value, arr) if bloom else np.arange(len(arr))
                for arr in seeds
            ]
            starts = np.concatenate(indices)
            values = np.concatenate([*map(np.take, seeds, indices)])
            ends = starts + np.repeat([*map(len, SEED_MASKS)], [*map(len, indices)])
            row_indices = np.searchsorted(words.bounds, starts, "right") - 1
            valid_indices = np.flatnonzero(ends <= words.bounds[row_indices + 1])
            for offset in range(0, len(valid_indices), _SEEDS_PER_BATCH):
                chunk = valid_indices[offset : offset + _SEEDS_PER_BATCH]
                text_starts = words.bounds[row_indices[chunk]]
                text_ends = words.bounds[row_indices[chunk] + 1]
                yield pa.record_batch(
                    {
                        key_col: batch[key_col].take(row_indices[chunk]),
                        "seed": values[chunk].view(np.int64),
                        "start": starts[chunk] - text_starts,
                        "end": ends[chunk] - text_starts,
                        "words": text_ends - text_starts,
                        "around": _extract_contexts(
                            hashes, starts[chunk], text_starts, text_ends
                        ),
                    }
                )

    schema = f"{key_col} bigint, seed bigint, start bigint, end bigint, words bigint, around binary"
    return texts.mapInArrow(generate_seeds, schema)


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced-seed hash at every position where the mask fits."""
    seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= np.uint64(0x9E3779B97F4A7C15)
            seeds += hashes[offset : offset + len(seeds)]
    return seeds


def _extract_contexts(
    hashes: np.ndarray,
    seed_starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> pa.Array:
    """Return each seed's context words as odd 32-bit hashes, zero-padded outside its text."""
    positions = seed_starts[:, None] + _CONTEXT_OFFSETS
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    contexts = (hashes.take(positions, mode="clip").astype(np.uint32) | 1) * in_bounds
    dtype = pa.binary(4 * len(_CONTEXT_OFFSETS))
    return pa.Array.from_buffers(
        dtype, len(seed_starts), [None, pa.py_buffer(contexts)]
    ).cast(pa.binary())


def _max_window_matches(doc_context: Column, item_context: Column) -> Column:
    """Return the maximum number of matching words in any sliding window over two contexts."""

    @F.arrow_udf("int")
    def count_max_matches(left: pa.Array, right: pa.Array) -> pa.Array:
        doc_hashes, item_hashes = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint32).reshape(
                -1, len(_CONTEXT_OFFSETS)
            )
            for side in (left, right)
        )
        prefix_sums = np.pad(
            ((doc_hashes == item_hashes) & (doc_hashes != 0)).cumsum(axis=1),
            ((0, 0), (1, 0)),
        )
        return pa.array(
            (prefix_sums[:, WINDOW:] - prefix_sums[:, :-WINDOW]).max(axis=1), pa.int32()
        )

    return count_max_matches(doc_context, item_context)
