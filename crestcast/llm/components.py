"""Connected components by iterative, partition-local graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches
from crestcast.llm.corpus import stored
from crestcast.llm.words import mix64
from crestcast.operators.joins import salted_join

EDGES_PER_TASK = 250_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each element's root, the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` in the edge list (`node`, `other`), with its component's `root`.

    Each task runs union-find on its partition to assign local roots. When a node gets different
    roots in different partitions, those roots are connected in the next, smaller graph. Roots are
    chosen in hash order, so long paths also shrink by a constant factor. Edges are partitioned by
    both endpoints, so a high-degree node is spread across all tasks.
    """
    levels = []
    edges = stored(edges.distinct(), "links")
    while (n_tasks := math.ceil(edges.count() / links_per_task)) > 1:
        local_roots = stored(
            _find_local_roots(edges.repartition(n_tasks, "node", "other")),
            "local-roots",
        )
        parents = stored(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("up")),
            "parents",
        )
        conflicts = salted_join(local_roots, parents, ["node"], "inner").filter(
            "root != up"
        )
        edges = stored(
            conflicts.select("root", "up").toDF("node", "other").distinct(), "links"
        )
        levels.append(parents)
    roots = stored(_find_local_roots(edges.coalesce(1)).drop("rank"), "roots")
    for parents in reversed(levels):
        joined = salted_join(parents, roots.toDF("up", "root"), ["up"], "left")
        roots = stored(
            joined.select("node", F.coalesce("root", "up").alias("root")), "roots"
        )
    return roots


def _find_local_roots(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        edge_arrays = [
            np.column_stack([batch["node"], batch["other"]]) for batch in batches
        ]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays).ravel()
            ranks, first_indices, inverse = np.unique(
                mix64(endpoints).view(np.int64), True, True
            )
            nodes = endpoints[first_indices]
            roots = union_pairs(np.arange(len(ranks)), inverse[::2], inverse[1::2])
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    return edges.mapInArrow(contract_partition, "node bigint, root bigint, rank bigint")
