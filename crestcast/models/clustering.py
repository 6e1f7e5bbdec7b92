"""K-means clustering of normalised price windows.

MLlib's `KMeans` samples its initial centroids per partition, so its results depend on how the input
is partitioned. Here the initial centroids are sampled by a hash of the row key, which makes the
clusters reproducible.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.functions.arrays import evaluate_once, total
from crestcast.functions.draws import draw
from crestcast.functions.vectors import row_slices, squared_distances, to_matrix
from crestcast.models.sums import KeyedVectors, sum_vectors
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.settings import SEED
from crestcast.sources.tables import create_small_df

# Shapes closer than this differ only by floating-point error.
_SHAPE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200


class Clusters(NamedTuple):
    """Fitted clusters. Rows are assigned to the nearest anchor; `centres` are the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def membership(self) -> Column:
        """Return a struct of each `shape`'s `cluster_no` and its `distance` to the centroid."""

        @F.arrow_udf("struct<cluster_no:int,distance:double>")
        def assign_batch(shapes: pa.Array) -> pa.Array:
            points = to_matrix(shapes, self.anchors.shape[1])
            labels = assign_clusters(points, self.anchors)
            distances = np.linalg.norm(points - self.centres[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels, distances], ["cluster_no", "distance"]
            )

        return assign_batch("shape")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its `cluster_no` and `centre`."""
        return create_small_df(
            spark, enumerate(self.centres), "cluster_no int, centre array<double>"
        )


def with_shape(windows: DataFrame) -> DataFrame:
    """Add `shape`: the window's highs, normalised by dividing by their mean."""
    mean_high = evaluate_once(total(F.col("highs")) / F.array_size("highs"))
    shape = F.transform("highs", lambda high: high / F.col("level"))
    return windows.withColumn("level", mean_high).select(
        *windows.columns, shape.alias("shape")
    )


def find_clusters(
    shapes: DataFrame, count: int = 8, tolerance: float = 0.02, seed: int = SEED
) -> Clusters:
    """Fit `count` non-empty clusters, or one per distinct shape if there are fewer.

    Runs Lloyd's algorithm over all rows until the fraction that would be reassigned is at most
    `tolerance`. The input is scanned repeatedly, so it should be stored or checkpointed.
    """
    centroids = init_centroids(shapes, count, rows=512 * count, seed=seed)
    if not len(centroids):
        return Clusters(centroids, centroids)
    # Anchors are set only while the centroids are exactly the means of the anchors' clusters.
    anchors = None
    for _ in range(_MAX_ITERATIONS):
        means, reassigned_ratio = _run_lloyd_iteration(
            shapes, centroids if anchors is None else anchors, centroids
        )
        outlier = _find_farthest_shape(shapes, means) if len(means) < count else None
        if outlier is not None:
            anchors = None
            centroids = np.vstack([means, outlier])
        elif len(means) < len(centroids):
            anchors, centroids = None, means
        elif anchors is not None and reassigned_ratio <= tolerance:
            return Clusters(anchors, centroids)
        else:
            anchors, centroids = centroids, means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def init_centroids(
    shapes: DataFrame, count: int, rows: int, seed: int = SEED
) -> np.ndarray:
    """Choose up to `count` initial centroids from a key-hashed sample of at most `rows` rows.

    Uses k-means++ (Arthur and Vassilvitskii, 2007), then refines the centroids on the same sample.
    """
    # Downsample first so that every task does not send its own top `rows` rows to the final sort.
    sample_modulus = max(1, shapes.count() // (2 * rows))
    hashed = shapes.select(draw("centres", seed, *SAMPLE_KEY).alias("draw"), "shape")
    downsampled = hashed.filter(F.col("draw") % sample_modulus == 0)
    sample = downsampled.orderBy("draw").limit(rows).toArrow()["shape"]
    if not len(sample):
        return np.empty((0, 0))
    points = to_matrix(sample, len(sample[0]))

    rng = np.random.default_rng(seed)
    indices = [0]
    min_distances = np.linalg.norm(points - points[0], axis=1)
    while len(indices) < count and min_distances.max() > _SHAPE_TOLERANCE:
        indices.append(
            rng.choice(
                len(points), p=min_distances**2 / (min_distances @ min_distances)
            )
        )
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[indices[-1]], axis=1)
        )
    return refine_centroids(points, points[indices], 10)


def refine_centroids(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Run Lloyd iterations on in-memory points and return the centroids of non-empty clusters."""
    for _ in range(iterations):
        centroids = _centroids_from_sums(
            _cluster_sums(points, assign_clusters(points, centroids), len(centroids))
        )
    return centroids


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    labels = np.empty(len(points), dtype=np.int32)
    for rows in row_slices(len(points), len(centroids)):
        labels[rows] = squared_distances(points[rows], centroids).argmin(axis=1)
    return labels


def _run_lloyd_iteration(
    shapes: DataFrame, anchors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated centroids and the fraction of rows reassigned relative to `anchors`."""

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for batch in batches:
            points = to_matrix(batch["shape"], centroids.shape[1])
            labels = assign_clusters(points, centroids)
            is_reassigned = labels != assign_clusters(points, anchors)
            sums = _cluster_sums(
                np.column_stack([points, is_reassigned]), labels, len(centroids)
            )
            yield from enumerate(sums)

    sums = np.array(
        list(sum_vectors(shapes.select("shape"), compute_partial_sums).values())
    )
    return _centroids_from_sums(sums[:, :-1]), sums[:, -1].sum() / sums[:, 0].sum()


def _cluster_sums(points: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Return one row per cluster: its point count followed by the sum of its points."""
    columns = [np.bincount(labels, weights, count) for weights in (None, *points.T)]
    return np.column_stack(columns)


def _centroids_from_sums(cluster_sums: np.ndarray) -> np.ndarray:
    non_empty = cluster_sums[cluster_sums[:, 0] > 0]
    return non_empty[:, 1:] / non_empty[:, :1]


def _find_farthest_shape(shapes: DataFrame, centroids: np.ndarray) -> np.ndarray | None:
    """Return the shape farthest from its nearest centroid, or None if all match a centroid."""
    distance = Clusters(centroids, centroids).membership()["distance"].alias("distance")
    ranked = shapes.select(distance, *SAMPLE_KEY, "shape").orderBy(
        F.desc("distance"), *SAMPLE_KEY
    )
    farthest = ranked.first()
    return np.array(farthest.shape) if farthest.distance > _SHAPE_TOLERANCE else None
