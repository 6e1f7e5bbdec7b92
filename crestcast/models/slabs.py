"""Exact nearest-neighbour search for each ticker's latest window, using a band join on trend.

The trend difference between two shapes is a lower bound on their distance, so windows are sorted by
trend and range-partitioned into slabs. Each probe first searches its own slab to get an upper bound
on its k-th nearest distance, then searches the other slabs within that bound. Tasks compare a slab
with its probes by matrix multiplication and emit only each probe's top matches, so the full set of
pairs is never materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.functions.vectors import row_slices, to_matrix
from crestcast.operators.ranking import number_rows, top_n_per_group
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.session import get_shuffle_partitions
from crestcast.sources.workspace import checkpoint

# Rows in a slab are grouped into bounding boxes along its leading principal axes.
_BOX_ROWS = 512
_BOX_AXES = 6
# Added to distance bounds so that rounding errors do not drop a match.
_TOLERANCE = 1e-12

_PAIR_SCHEMA = (
    "ticker string, end_date date, match_ticker string, match_end_date date, distance double, "
    "next_ratio double"
)


def find_nearest_in_slabs(
    shapes: DataFrame, width: int, k: int, task_rows: int
) -> DataFrame:
    """Return pairs that include the `k` nearest candidates for each ticker's latest stored shape.

    Each task holds at most roughly `task_rows` windows and `task_rows` probes.
    """
    partitions = get_shuffle_partitions(shapes.sparkSession)
    trend_df = shapes.withColumn("trend", _project_onto_trend(width))
    numbered_df, num_rows = number_rows(trend_df, ["trend", *SAMPLE_KEY], "row_no")
    slab_rows = min(task_rows, max(_BOX_ROWS, math.ceil(num_rows / partitions)))
    slabs_df = numbered_df.withColumn(
        "slab", F.floor(F.col("row_no") / slab_rows)
    ).drop("row_no")
    latest_df = top_n_per_group(slabs_df, ["ticker"], [F.desc("end_date")], 1, "age")
    probes_df = checkpoint(latest_df.select(*SAMPLE_KEY, "shape", "trend", "slab"))
    num_salts = max(1, math.ceil(probes_df.count() / task_rows))
    replicated_df = slabs_df.withColumn(
        "party", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )

    def search_slabs(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("party", F.pmod(F.hash("ticker"), F.lit(num_salts)))
        # Both sides share a lineage, so re-alias their columns to avoid an ambiguous self-join.
        sides = (side.toDF(*side.columns) for side in (salted_df, replicated_df))
        keys = ("slab", "party")
        left, right = (
            side.repartition(partitions, *keys).groupBy(*keys) for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda probes, slab: _search_slab(probes, slab, width, k), _PAIR_SCHEMA
        )

    own_slab_pairs = checkpoint(
        search_slabs(probes_df.withColumn("bound", F.lit(math.inf)))
    )
    kth_distance = F.when(F.count("*") == k, F.max("distance")).alias("bound")
    bounded_df = probes_df.join(
        own_slab_pairs.groupBy("ticker").agg(kth_distance), "ticker", "left"
    )
    bounded_df = bounded_df.withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
    extents_df = slabs_df.groupBy(F.col("slab").alias("other")).agg(
        F.min("trend").alias("low"), F.max("trend").alias("high")
    )
    trend_gap = F.greatest(
        F.col("low") - F.col("trend"), F.col("trend") - F.col("high")
    )
    within_bound = F.nanvl(trend_gap, F.lit(0.0)) <= F.col("bound") + _TOLERANCE
    joined_df = bounded_df.join(
        F.broadcast(extents_df), within_bound & (F.col("slab") != F.col("other"))
    )
    cross_slab_probes = joined_df.select(
        *SAMPLE_KEY, "shape", "bound", F.col("other").alias("slab")
    )
    return own_slab_pairs.union(search_slabs(cross_slab_probes))


def _project_onto_trend(width: int) -> Column:
    """Project `shape` onto a unit-norm half cosine, the direction in which price paths vary most."""
    basis = np.cos(np.pi * (np.arange(width) + 0.5) / width)
    weights = (basis / np.linalg.norm(basis)).tolist()
    return F.expr(
        " + ".join(f"shape[{i}] * {weight!r}D" for i, weight in enumerate(weights))
    )


def _search_slab(probes: pa.Table, slab: pa.Table, width: int, k: int) -> pa.Table:
    """Pair each probe with its `k` nearest candidates in the slab that are within its `bound`."""
    slab = slab.sort_by([(name, "ascending") for name in SAMPLE_KEY])
    distances = np.full((len(probes), k), np.inf)
    matches = np.full((len(probes), k), -1)
    bounds = probes["bound"].to_numpy().copy()
    for probe_idx, candidate_dist, candidate_idx in _iter_box_candidates(
        probes, slab, width, k, bounds
    ):
        candidate_dist = np.c_[distances[probe_idx], candidate_dist]
        candidate_idx = np.c_[matches[probe_idx], candidate_idx]
        top_k = np.lexsort((candidate_idx, candidate_dist))[:, :k]
        distances[probe_idx] = np.take_along_axis(candidate_dist, top_k, 1)
        matches[probe_idx] = np.take_along_axis(candidate_idx, top_k, 1)
        bounds[probe_idx] = np.minimum(bounds[probe_idx], distances[probe_idx, -1])
    is_valid = (matches >= 0) & (distances <= bounds[:, None])
    probe_rows = probes.select(SAMPLE_KEY).take(is_valid.nonzero()[0])
    match_rows = slab.drop_columns("shape").take(matches[is_valid])
    columns = {name: probe_rows[name] for name in SAMPLE_KEY}
    columns |= {f"match_{name}": match_rows[name] for name in SAMPLE_KEY}
    return pa.table(
        columns
        | {"distance": distances[is_valid], "next_ratio": match_rows["next_ratio"]}
    )


def _iter_box_candidates(
    probes: pa.Table, slab: pa.Table, width: int, k: int, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, distances, slab row indices) for each box's top candidates.

    The caller may tighten `bounds` in place while iterating. Missing candidates have distance inf.
    """
    queries, points = (to_matrix(side["shape"], width) for side in (probes, slab))
    finite_rows = np.flatnonzero(np.isfinite(points).all(axis=1))
    if not (len(probes) and len(finite_rows)):
        return
    same_ticker_probe = (
        pc.index_in(slab["ticker"], probes["ticker"]).fill_null(-1).to_numpy()
    )
    target_dates = slab["target_date"].to_numpy()
    probe_dates = probes["end_date"].to_numpy()
    centered = points[finite_rows] - points[finite_rows].mean(axis=0)
    axes = np.linalg.eigh(centered.T @ centered)[1][:, -_BOX_AXES:].T
    query_proj = axes @ queries.T
    point_proj = axes @ points.T
    for box in _split_into_boxes(point_proj, finite_rows):
        low = point_proj[:, box].min(1, keepdims=True)
        high = point_proj[:, box].max(1, keepdims=True)
        gaps = np.linalg.norm(query_proj - query_proj.clip(low, high), axis=0)
        eligible = np.flatnonzero(
            (gaps <= bounds + _TOLERANCE) & (probe_dates >= target_dates[box].min())
        )
        # Shift to a nearby origin to preserve floating-point precision for small distances.
        origin = points[box[0]]
        shifted_points = points[box] - origin
        coefficients = np.c_[
            -2 * shifted_points, np.square(shifted_points).sum(axis=1)
        ].T
        for chunk in row_slices(len(eligible), len(box), 1 << 17):
            probe_idx = eligible[chunk]
            shifted_queries = queries[eligible[chunk]] - origin
            # Squared distances, minus a term that is constant for each probe.
            scores = (
                np.c_[shifted_queries, np.ones(len(shifted_queries))] @ coefficients
            )
            min_squared_dist = scores.min(axis=1) + np.square(shifted_queries).sum(
                axis=1
            )
            within_bound = min_squared_dist <= bounds[probe_idx] ** 2 + _TOLERANCE
            if within_bound.any():
                probe_idx = probe_idx[within_bound]
                scores = scores[within_bound]
                scores[same_ticker_probe[box] == probe_idx[:, None]] = np.inf
                scores[target_dates[box] > probe_dates[probe_idx, None]] = np.inf
                top_k, is_finite = _pop_smallest(scores, k)
                squared_diffs = np.square(queries[probe_idx, None] - points[box[top_k]])
                distances = np.sqrt(squared_diffs.cumsum(axis=2)[..., -1])
                yield probe_idx, np.where(is_finite, distances, np.inf), box[top_k]


def _split_into_boxes(
    coordinates: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect rows on the highest-variance axis and yield each box's sorted indices."""
    if len(rows) <= _BOX_ROWS:
        yield np.sort(rows)
    else:
        subset = coordinates[:, rows]
        partitioned = rows[
            subset[subset.var(axis=1).argmax()].argpartition(len(rows) // 2)
        ]
        for half in np.array_split(partitioned, 2):
            yield from _split_into_boxes(coordinates, half)


def _pop_smallest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Set each row's `k` smallest scores to inf; return their indices and which were finite."""
    rows = np.arange(len(scores))
    indices = np.empty((len(rows), k), int)
    is_finite = np.empty((len(rows), k), bool)
    for rank in range(k):
        indices[:, rank] = min_idx = scores.argmin(axis=1)
        is_finite[:, rank] = np.isfinite(scores[rows, min_idx])
        scores[rows, min_idx] = np.inf
    return indices, is_finite
