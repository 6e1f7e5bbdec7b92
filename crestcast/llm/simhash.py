"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is split into a ring of `d + 1` segments. If two fingerprints are within Hamming
distance `d`, there is a starting segment from which every chain of `l` consecutive segments differs
in at most `l * d / (d + 1)` bits. That segment therefore matches exactly and the next differs in at
most one bit, which gives the blocking keys for candidate generation. Longer chains prune the
candidate pairs before the full Hamming distance check. The filter has no false negatives.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches, text_slices, rebatch_by_key
from crestcast.llm.components import connected_components, union_pairs
from crestcast.llm.corpus import join_by_id, stored, select_texts
from crestcast.operators.joins import salted_join, broadcast_or_salted_join
from crestcast.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 2048

_HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
# The segment that may differ by one bit is split into this many parts; each blocking key omits one.
_PARTS = 4
_SAMPLES_PER_BLOCK = 64


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than `shingle_words` forms one shingle; null text or text with no words gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        raw = texts.fill_null("").cast(pa.binary())
        text_iter = (
            text for chunk in text_slices(raw) for text in raw[chunk].to_pylist()
        )
        return pa.array(
            [simhash(text, shingle_words) for text in text_iter], pa.int64()
        )

    return simhash_udf(text)


@dataclass(frozen=True)
class Ring:
    """Pigeonring filter for a Hamming threshold, with one hash table per start segment and key."""

    max_distance: int

    def keys(self) -> np.ndarray:
        """Return each table's mask of the bits that fingerprints must match to share a bucket."""
        masks = [
            _bitmask(first) | _bitmask(second) & ~_bitmask(part)
            for first, second, *_ in self._rotations()
            for part in np.array_split(second, _PARTS)
        ]
        return np.array(masks, np.uint64)

    def bucket(self) -> Column:
        """Return the bucket id: a hash of `table` and `fingerprint` masked by that table's key."""
        masks = F.array(
            *(F.lit(mask).cast("bigint") for mask in self.keys().view("i8").tolist())
        )
        return F.xxhash64(
            "table", F.col("fingerprint").bitwiseAND(masks[F.col("table")])
        )

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return per-table masks and a distance limit for chain lengths 2 to `max_distance`."""
        num_segments = self.max_distance + 1
        rotations = self._rotations()
        filters = []
        for length in range(2, num_segments):
            masks = np.array(
                [_bitmask(np.concatenate(ring[:length])) for ring in rotations], "u8"
            )
            filters.append(
                (np.repeat(masks, _PARTS), length * self.max_distance // num_segments)
            )
        return filters

    def _rotations(self) -> list[list[np.ndarray]]:
        """Return every rotation of the segments' bit indices, repeating its first segment last."""
        segments = np.array_split(np.arange(64), self.max_distance + 1)
        return [
            segments[start:] + segments[: start + 1] for start in range(len(segments))
        ]


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (`node`, `other`) spanning each group of near-duplicate `fingerprint` values.

    Each task emits a spanning forest of its matches rather than all pairs. Skewed buckets are split
    into blocks of about `block_rows`, which are first searched independently. This connects most of
    a large near-duplicate group, so its blocks need comparing only with the remaining blocks and
    not with each other.
    """
    ring = Ring(max_distance)
    table = F.explode(F.sequence(F.lit(0), F.lit(len(ring.keys()) - 1))).alias("table")
    entries = distinct_fingerprints.select("fingerprint", table).withColumn(
        "bucket", ring.bucket()
    )
    skewed_buckets = _find_skewed_buckets(entries, block_rows)
    num_skewed = skewed_buckets.count()
    with_blocks = broadcast_or_salted_join(
        entries, skewed_buckets, ["bucket"], "left", 32 * num_skewed
    )
    edges = _find_edges_in_tiles(
        with_blocks.withColumn("tile", _block_id(F.coalesce("blocks", F.lit(1)))), ring
    )
    if not num_skewed:
        return edges
    edges = stored(edges, "block-links")
    tiles = _build_unresolved_tiles(
        with_blocks.dropna(subset="blocks"), connected_components(edges), block_rows
    )
    return edges.union(_find_edges_in_tiles(tiles, ring))


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `component_id` to a materialised DataFrame of `doc_id` and `fingerprint`."""
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct = stored(min_doc_ids, "distinct-fingerprints")
    roots = connected_components(
        find_fingerprint_edges(distinct, max_distance, block_rows)
    )
    members = stored(
        distinct.join(roots.toDF("fingerprint", "root"), "fingerprint"), "members"
    )
    labels = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labelled = salted_join(members, labels, ["root"], "inner").select(
        "fingerprint", "linked_id"
    )
    component_id = F.coalesce("linked_id", "first_id").alias("component_id")
    components = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint", component_id
    )
    joined = salted_join(fingerprints, components, ["fingerprint"], "left")
    return joined.select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every input row.

    The component id is the smallest `doc_id` reachable through edges of Hamming distance at most
    `max_distance`, and is null only if every id in the component is null. Fingerprints are
    deduplicated first, so exact duplicates and empty texts add no search cost. Sharing a `doc_id`
    does not connect rows.
    """
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = stored(
        select_texts(docs).select("doc_id", fingerprint_col), "fingerprints"
    )
    return find_fingerprint_components(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row for the smallest `doc_id` in each group. Rows with null ids are dropped."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return join_by_id(docs, canonical_ids, "left_semi")


def _bitmask(bits: np.ndarray) -> int:
    return sum(1 << bit for bit in bits.tolist())


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "fingerprint"), num_blocks)


def _find_skewed_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Estimate `blocks` per skewed `bucket`. Sampling error affects partitioning, not results."""
    sample_step = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sampled = entries.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(sample_step)) == 0)
    sizes = sampled.groupBy("bucket").agg(
        F.ceil(F.count("*") * sample_step / block_rows).alias("blocks")
    )
    return stored(sizes.filter("blocks > 2"), "crowded-buckets")


def _build_unresolved_tiles(
    entries: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Build a `tile` per block pair in a bucket, unless both are in its largest known component."""
    with_roots = entries.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = stored(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "crowds"
    )
    component_sizes = with_roots.groupBy("bucket", "root").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.ceil(F.max("count") / block_rows).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("outer"),
    )
    with_layout = salted_join(
        with_roots, layouts.filter("outer > 0"), ["bucket"], "inner"
    )
    # Blocks outside the largest component are numbered first.
    in_largest = F.col("root") == F.col("largest")
    inner = F.col("inner")
    outer = F.col("outer")
    block_id = F.when(in_largest, outer + _block_id(inner)).otherwise(_block_id(outer))
    num_blocks = outer + inner
    other_ids = F.sequence(
        F.lit(0).cast("bigint"), F.when(in_largest, outer).otherwise(num_blocks) - 1
    )
    paired = with_layout.withColumn(
        "with", F.explode(F.array_remove(other_ids, block_id))
    )
    return paired.withColumn(
        "tile", F.least(block_id, "with") * num_blocks + F.greatest(block_id, "with")
    )


def _find_edges_in_tiles(tiles: DataFrame, ring: Ring) -> DataFrame:
    """Find near-duplicate edges among entries that share a bucket and a `tile`."""

    def emit_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "meeting"):
            group_keys, tables, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            roots = _cluster_fingerprints(
                group_keys, tables, fingerprints.view(np.uint64), ring
            )
            non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"node": fingerprints[non_root], "other": fingerprints[roots[non_root]]}
            )

    # Recompute the group key after the shuffle to keep it out of the shuffled data.
    group_key = F.xxhash64(ring.bucket(), "tile")
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    shuffled = tiles.select("fingerprint", "table", "tile").repartition(
        num_partitions, group_key
    )
    keyed = shuffled.select(group_key.alias("meeting"), "table", "fingerprint")
    return keyed.sortWithinPartitions("meeting").mapInArrow(
        emit_edges, "node bigint, other bigint"
    )


def _cluster_fingerprints(
    group_keys: np.ndarray, tables: np.ndarray, fingerprints: np.ndarray, ring: Ring
) -> np.ndarray:
    """Return each entry's union-find root, comparing pairs in each group at increasing offsets."""
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    group_ends = np.searchsorted(group_keys, group_keys, "right")
    chains = ring.chains()
    for offset in range(1, len(fingerprints)):
        left = active = active[active + offset < group_ends[active]]
        if not len(left):
            break
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, threshold in chains:
            is_candidate = (
                np.bitwise_count(diff_bits & masks[tables[left]]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = union_pairs(roots, left, left + offset)
    return roots
