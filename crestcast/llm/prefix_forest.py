"""Approximate nearest neighbours in a hash-prefix forest (Bawa, Condie and Ganesan, 2005).

In each tree, a vector's hash string tells on which side of random planes it lies, and the tree is
the sorted array of these strings. A query descends to its longest matching prefix, and then all
trees ascend in step to ever shorter ones. There is no limit on candidates: the ascent ends once a
vector nearer than those at hand would most likely have turned up (Aumüller and others, 2019).

The rows are dealt into shards of bounded size, each with a forest of its own, and the queries into
blocks that visit every shard twice. The first visit ascends a little, and the best finds of all
shards together give each query a radius. The second ascends as far as that radius demands, so a
shard without any near vector is not searched to its root for its own best ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crestcast.llm.corpus import stored
from crestcast.operators.ranking import top_n_per_group
from crestcast.session import get_shuffle_partitions
from crestcast.settings import SEED

_HASH_BITS = 48
_TREES_PER_BATCH = 4
# The first visit to a shard ends once it has met this many rows for each wanted neighbour.
_PROBE_ROWS = 10
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSpec:
    """Each true neighbour is found with a chance of `recall` or more; 1 makes the search exact."""

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = SEED


class Forest:
    """The trees over one shard. They share one sorted array, with the tree's number in front."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, spec: ForestSpec):
        self.ids = ids
        self.vectors = vectors
        self.spec = spec
        self.centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self.centre, axis=1)
        self.radii = (radii.min(), radii.max())
        shape = (spec.trees * _HASH_BITS, vectors.shape[1])
        self.planes = np.random.default_rng(spec.seed).standard_normal(
            shape, np.float32
        )
        strings = self.hash_strings(vectors).ravel()
        order = strings.argsort()
        self.strings = np.hstack([0, strings[order], (spec.trees + 1) << _HASH_BITS])
        self.rows = np.pad(order // spec.trees, 1)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors by trees: the number of the tree, from 1, followed by the bits of the string."""
        offsets = vectors - self.centre
        scales = np.abs(offsets).max(axis=1, keepdims=True)
        directions = (offsets / np.where(scales > 0, scales, 1)).astype(np.float32)
        packed = np.zeros((len(vectors), self.spec.trees, 8), np.uint8)
        for tree in range(0, self.spec.trees, _TREES_PER_BATCH):
            planes = self.planes[
                tree * _HASH_BITS : (tree + _TREES_PER_BATCH) * _HASH_BITS
            ]
            above = (directions @ planes.T > 0).reshape(len(vectors), -1, _HASH_BITS)
            sides = np.packbits(above, axis=2)
            packed[:, tree : tree + _TREES_PER_BATCH, : _HASH_BITS // 8] = sides
        return (
            packed.view("<i8")[:, :, 0]
            | np.arange(1, self.spec.trees + 1) << _HASH_BITS
        )

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        strings: np.ndarray,
        radius: float,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The ids and distances of the nearest other rows in the radius, and how many were met.

        Without a finite radius, this is the short first visit.
        """
        met = self.ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = np.searchsorted(self.strings, strings)
        while True:
            # The longest prefix that any tree can add lies just outside its range so far.
            closest = np.minimum(
                self.strings[low - 1] ^ strings, self.strings[high] ^ strings
            )
            free_bits = int(closest.min()).bit_length()
            searched = _HASH_BITS - free_bits + 1
            reach = distances[-1] if len(ids) == count else radius
            scouted = radius == math.inf and met.sum() > _PROBE_ROWS * count
            done = free_bits and (
                scouted or self._is_enough(query, reach, max(searched, 1))
            )
            if done or searched <= 0:
                return ids, distances, int(met.sum())
            prefixes = strings >> free_bits
            wider = np.searchsorted(
                self.strings, np.array([prefixes, prefixes + 1]) << free_bits
            )
            fresh = np.zeros_like(met)
            fresh[
                self.rows[
                    _concat_ranges(np.append(wider[0], high), np.append(low, wider[1]))
                ]
            ] = True
            rows = np.flatnonzero(fresh & ~met)
            met, (low, high) = met | fresh, wider
            gaps = self.vectors.take(rows, axis=0)
            gaps -= query
            measured = np.sqrt(np.square(gaps, out=gaps).sum(axis=1))
            better = measured <= reach
            ids = np.append(ids, self.ids[rows[better]])
            distances = np.append(distances, measured[better])
            best = np.lexsort((ids, distances))[:count]
            ids, distances = ids[best], distances[best]

    def _is_enough(self, query: np.ndarray, distance: float, depth: int) -> bool:
        """Whether a row within the distance most likely shares `depth` bits in some tree.

        Two vectors share a bit with the chance `1 - angle / pi`. Seen from the centre, the angle of
        such a row is widest at a radius of `sqrt(own radius ** 2 - distance ** 2)`.
        """
        own = np.linalg.norm(query - self.centre)
        other = np.clip(math.sqrt(max(own**2 - distance**2, 0)), *self.radii)
        if not own * other or self.spec.recall >= 1:
            return False
        angle = math.acos(
            np.clip((own**2 + other**2 - distance**2) / (2 * own * other), -1, 1)
        )
        return (
            1 - (1 - angle / math.pi) ** depth
        ) ** self.spec.trees <= 1 - self.spec.recall


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, count: int, spec: ForestSpec = ForestSpec()
) -> DataFrame:
    """Each query's `count` nearest rows, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`. The score is the exact Euclidean distance, and ties
    go to the smaller id. A query does not find its own id, nor vectors of another length. Rows
    without an id, or whose vector is null, empty, zero or not all finite numbers, take no part.
    Of rows that share an id and a length, the least vector stands for all.
    """
    queries, rows = stored(_deduplicate_vectors(queries), "queries"), stored(
        _deduplicate_vectors(rows), "vectors"
    )
    shards = max(1, math.ceil(rows.count() / spec.shard_rows))
    blocks = max(1, math.ceil(queries.count() / spec.block_rows))

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        found = []
        lengths = (
            {*pc.list_value_length(t["embedding"]).to_pylist()}
            for t in (asked, indexed)
        )
        for length in set.intersection(*lengths):
            (held, vectors), (own, sought) = _to_sorted_matrix(
                indexed, length
            ), _to_sorted_matrix(asked, length)
            forest = Forest(held["vec_id"].to_numpy(), vectors, spec)
            query_ids = own["vec_id"].to_numpy()
            radii = own["radius"].to_numpy()
            for query in zip(
                query_ids, sought, forest.hash_strings(sought), radii, strict=True
            ):
                ids, distances, _ = forest.nearest(*query, count)
                found.append(
                    pa.record_batch(
                        [np.full(len(ids), query[0]), ids, distances], _NEIGHBOUR_SCHEMA
                    )
                )
        return pa.Table.from_batches(found, _NEIGHBOUR_SCHEMA).combine_chunks()

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def visit(asked: DataFrame) -> DataFrame:
        sides = (
            asked.select("*", every(shards).alias("shard"), own(blocks).alias("block")),
            rows.select("*", own(shards).alias("shard"), every(blocks).alias("block")),
        )
        width = get_shuffle_partitions(rows.sparkSession)
        tile = ("shard", "block")
        left, right = (side.repartition(width, *tile).groupBy(*tile) for side in sides)
        return left.cogroup(right).applyInArrow(
            search, from_arrow_schema(_NEIGHBOUR_SCHEMA)
        )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], ["score", "vec_id"], count, "rank")

    scouted = stored(
        best(visit(queries.withColumn("radius", F.lit(math.inf)))), "scouted"
    )
    # A query that is still short of neighbours has met every row already.
    radii = scouted.where(F.col("rank") == count).selectExpr(
        "query_id vec_id", "score radius"
    )
    found = visit(queries.join(radii, "vec_id")).union(scouted.drop("rank")).distinct()
    return best(found).select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """One vector for each id and length, so that a repeated id cannot overfill its shard."""
    unfit = F.exists("embedding", lambda x: x.isNull() | (F.abs(x) >= math.inf))
    usable = (
        F.col("vec_id").isNotNull() & ~unfit & F.exists("embedding", lambda x: x != 0)
    )
    kept = rows.select(F.col("vec_id").cast("bigint"), "embedding").where(usable)
    by_id = kept.groupBy("vec_id", F.size("embedding").alias("length"))
    return by_id.agg(F.min("embedding").alias("embedding")).drop("length")


def _to_sorted_matrix(rows: pa.Table, length: int) -> tuple[pa.Table, np.ndarray]:
    """The rows with vectors of this length in order of id, and those vectors as a matrix."""
    rows = rows.filter(
        pc.equal(pc.list_value_length(rows["embedding"]), length)
    ).sort_by("vec_id")
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return rows, values.astype(np.float64).reshape(-1, length)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, in one array."""
    sizes = ends - starts
    return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
