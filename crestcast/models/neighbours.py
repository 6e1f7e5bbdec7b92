"""Nearest-neighbour search from each ticker's latest window to past windows of other tickers.

Candidates are indexed in a hierarchical k-means tree (Fukunaga and Narendra, 1975): executors
recursively split oversized cells until each leaf has at most a few dozen rows. Each query runs a
beam search, keeping a fixed number of the nearest cells per level, and is compared with the rows in
the leaves it reaches. The cost per query therefore grows only with the depth of the tree.

In high dimensions few cells can be safely pruned, so exact search uses `crestcast.models.slabs`
instead. Its cost does grow with the number of candidates.

A cell's ID is its path in the tree, one character per level, so a prefix identifies an ancestor.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.functions.draws import draw
from crestcast.functions.vectors import to_matrix
from crestcast.models.clustering import refine_centroids, assign_clusters, with_shape
from crestcast.models.slabs import find_nearest_in_slabs
from crestcast.operators.joins import salted_join, broadcast_or_salted_join
from crestcast.operators.ranking import top_n_per_group
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.session import get_shuffle_partitions
from crestcast.settings import SEED
from crestcast.sources.workspace import checkpoint

BEAM_WIDTH = 48
LEAF_ROWS = 64
TILE_ROWS = 50_000

_TILES_PER_SLAB = 4
_BRANCHING_FACTOR = 32
# Sample size for fitting a cell's child centroids. The rows with the lowest hashes are used.
_FIT_SAMPLE_ROWS = 1024
_FIT_ITERATIONS = 4


def find_nearest_windows(
    windows: DataFrame,
    k: int = 5,
    beam: int | None = BEAM_WIDTH,
    tile_rows: int = TILE_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Find the `k` nearest neighbours of each ticker's latest trading window.

    Only windows whose target was known by the query's end date are eligible. `distance` is the
    exact distance between the shapes, and `next_ratio` is the match's target divided by its last
    high. Each query searches `beam` leaves, or all leaves if `beam` is None. If `exact` is set,
    `beam` is ignored and the true nearest neighbours are returned.
    """
    order_by = ["distance", "match_ticker", "match_end_date"]
    pairs = generate_candidate_pairs(windows, k, beam, tile_rows, exact)
    ranked = top_n_per_group(pairs, ["ticker"], order_by, k, "match_no")
    return ranked.select("ticker", "match_no", *pairs.columns[1:])


def generate_candidate_pairs(
    windows: DataFrame,
    k: int = 5,
    beam: int | None = BEAM_WIDTH,
    tile_rows: int = TILE_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Return one row for each query-candidate pair found by the search."""
    next_ratio = (F.col("target") / F.element_at("highs", -1)).alias("next_ratio")
    shapes = checkpoint(
        with_shape(windows).select(*SAMPLE_KEY, "target_date", "shape", next_ratio)
    )
    width = max((len(row.shape) for row in shapes.take(1)), default=1)
    if exact:
        return find_nearest_in_slabs(shapes, width, k, _TILES_PER_SLAB * tile_rows)
    latest = top_n_per_group(shapes, ["ticker"], [F.desc("end_date")], 1, "age")
    queries = checkpoint(latest.select(*SAMPLE_KEY, F.col("shape").alias("sought")))

    # The earliest windows are fallback candidates for every query, so it gets enough matches
    # (if they exist) regardless of which leaves it reaches.
    is_fallback = _is_among_earliest(shapes, k)
    indexed = _assign_leaf_cells(shapes.filter(~is_fallback), width, tile_rows)
    candidates = indexed.unionByName(
        shapes.filter(is_fallback).withColumn("cell", F.lit("early"))
    )
    matches = candidates.withColumnsRenamed(
        {name: f"match_{name}" for name in SAMPLE_KEY}
    )
    query_cells = _beam_search(queries, indexed, width, beam).union(
        queries.withColumn("cell", F.lit("early"))
    )
    pairs = salted_join(checkpoint(query_cells), matches, ["cell"], "inner")
    eligible = pairs.filter("ticker <> match_ticker AND target_date <= end_date")
    distance = _distance("sought", "shape", width).alias("distance")
    return eligible.select(
        *SAMPLE_KEY, "match_ticker", "match_end_date", distance, "next_ratio"
    )


def _is_among_earliest(shapes: DataFrame, k: int) -> Column:
    """Return a predicate matching the earliest `2 * k` windows, with at most `k` per ticker."""
    per_ticker = top_n_per_group(
        shapes.drop("shape"), ["ticker"], ["target_date"], k, "age"
    )
    earliest = (
        per_ticker.orderBy("target_date", "ticker").select(*SAMPLE_KEY).take(2 * k)
    )
    conditions = (
        (F.col("ticker") == ticker) & (F.col("end_date") == day)
        for ticker, day in earliest
    )
    return F.greatest(F.lit(False), F.lit(False), *conditions)


def _assign_leaf_cells(shapes: DataFrame, width: int, tile_rows: int) -> DataFrame:
    """Add the leaf `cell` of every shape.

    A cell with up to `tile_rows` rows is split down to its leaves in one task. A larger cell is
    partitioned into tiles and split by one level. Its tiles all fit on the same sample, so they
    get the same child centroids.
    """
    row_hash = draw("cell", SEED, *SAMPLE_KEY)
    pending = shapes.withColumns(
        {"cell": F.lit(""), "lot": row_hash, "in_leaf": F.lit(False)}
    )
    schema = pending.schema.toNullable()
    finished = pending.limit(0)

    def split_cell(tile: pa.Table, fit_sample: pa.Table) -> pa.Table:
        if not len(tile):
            return tile.select(schema.names)
        tile = tile.sort_by("lot")
        points = to_matrix(tile["shape"], width)
        is_whole_cell = not len(fit_sample)
        if is_whole_cell:
            paths = _compute_leaf_paths(points, tile["lot"].to_numpy())
        else:
            sample = to_matrix(fit_sample.sort_by("lot")["shape"], width)
            paths = _assign_child_cells(
                points, tile["lot"].to_numpy(), sample, tile["count"][0].as_py()
            )
        updates = {
            "cell": tile["cell"][0].as_py() + paths,
            "in_leaf": np.full(len(tile), is_whole_cell),
        }
        return pa.table({name: updates.get(name, tile[name]) for name in schema.names})

    while num_cells := (
        cell_sizes := checkpoint(pending.groupBy("cell").count())
    ).count():
        with_sizes = broadcast_or_salted_join(
            pending, cell_sizes, ["cell"], "inner", 64 * num_cells
        )
        num_tiles = F.ceil(F.col("count") / tile_rows)
        tiled = with_sizes.withColumn("piece", F.pmod("lot", num_tiles))
        # Downsample first so that every task does not send its lowest-hash rows to the final sort.
        has_low_hash = F.col("lot") / 2.0**64 + 0.5 < 2 * _FIT_SAMPLE_ROWS / F.col(
            "count"
        )
        downsampled = with_sizes.filter((num_tiles > 1) & has_low_hash)
        cell_samples = top_n_per_group(
            downsampled, ["cell"], ["lot"], _FIT_SAMPLE_ROWS, "no"
        )
        tile_samples = cell_samples.withColumn(
            "piece", F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
        )
        # Both sides share a lineage, so re-alias their columns to avoid ambiguous references.
        sides = (
            df.toDF(*df.columns).repartition(
                get_shuffle_partitions(df.sparkSession), "cell", "piece"
            )
            for df in (tiled, tile_samples)
        )
        grouped_tiles, grouped_samples = (
            side.groupBy("cell", "piece") for side in sides
        )
        level = checkpoint(
            grouped_tiles.cogroup(grouped_samples).applyInArrow(split_cell, schema)
        )
        finished = finished.union(level.filter("in_leaf"))
        pending = level.filter("NOT in_leaf")
    return finished.select(*shapes.columns, "cell")


def _compute_leaf_paths(points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each point's leaf path relative to the current cell. Points must be sorted by hash."""
    if len(points) <= LEAF_ROWS:
        return np.full(len(points), "", object)
    paths = _assign_child_cells(points, hashes, points[:_FIT_SAMPLE_ROWS], len(points))
    for mask in [paths == child for child in set(paths)]:
        paths[mask] += _compute_leaf_paths(points[mask], hashes[mask])
    return paths


def _assign_child_cells(
    points: np.ndarray, hashes: np.ndarray, sample: np.ndarray, cell_size: int
) -> np.ndarray:
    """Return each point's one-character child ID within a cell of `cell_size` rows."""
    num_children = min(_BRANCHING_FACTOR, max(2, math.ceil(2 * cell_size / LEAF_ROWS)))
    distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    centroids = refine_centroids(sample, distinct[:num_children], _FIT_ITERATIONS)
    # Identical shapes, such as flat lines, can only be split by hash.
    labels = (
        assign_clusters(points, centroids)
        if len(centroids) > 1
        else hashes // cell_size % num_children
    )
    return np.array([chr(ord("0") + child) for child in range(num_children)], object)[
        labels
    ]


def _beam_search(
    queries: DataFrame, indexed: DataFrame, width: int, beam: int | None
) -> DataFrame:
    """Return each leaf `cell` a query reaches, pruning cells with no target known by its date."""

    def aggregate_nodes(
        df: DataFrame, cell: Column, vector_col: str, size: Column, date_col: str
    ) -> DataFrame:
        sums = F.expr(
            f"array({', '.join(f'sum({vector_col}[{i}])' for i in range(width))})"
        )
        aggregates = (
            sums.alias("sums"),
            size.alias("size"),
            F.min(date_col).alias("known_from"),
        )
        return df.groupBy(cell.alias("node")).agg(*aggregates)

    leaves = checkpoint(
        aggregate_nodes(indexed, F.col("cell"), "shape", F.count("*"), "target_date")
    )
    num_leaves, depth = leaves.agg(F.count("*"), F.max(F.length("node"))).first()
    frontier = queries.withColumn("cell", F.lit(""))
    for parent_level, level in itertools.pairwise(range((depth or 0) + 1)):
        nodes = aggregate_nodes(
            leaves, F.left("node", F.lit(level)), "sums", F.sum("size"), "known_from"
        )
        centroid = F.transform("sums", lambda total: total / F.col("size")).alias(
            "centre"
        )
        parent = F.left("node", F.lit(parent_level)).alias("cell")
        nodes = nodes.select(parent, "node", "known_from", centroid)
        estimated_bytes = min(num_leaves, _BRANCHING_FACTOR**level) * (8 * width + 64)
        children = broadcast_or_salted_join(
            frontier, nodes, ["cell"], "inner", estimated_bytes
        ).filter("known_from <= end_date")
        if beam:
            # Round so that the floating-point summation order of a centroid does not break ties.
            distances = children.withColumn(
                "gap", F.round(_distance("sought", "centre", width), 9)
            )
            children = top_n_per_group(
                distances, ["ticker"], ["gap", "known_from", "node"], beam, "no"
            )
        frontier = checkpoint(
            children.select(*queries.columns, F.col("node").alias("cell"))
        )
    return frontier


def _distance(left: str, right: str, width: int) -> Column:
    """Return the Euclidean distance, unrolled because Spark has no codegen for lambda functions."""
    squared_diffs = (f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(width))
    return F.sqrt(F.expr(" + ".join(squared_diffs)))
