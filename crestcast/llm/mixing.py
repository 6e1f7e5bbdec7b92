"""Mixing sources to target weights by the cube method (Deville and Tillé, 2004).

A source's target sets one sampling rate for all its documents. The integer part is a guaranteed
number of copies, and the fractional part is the inclusion probability of one more. The flight phase
runs a random walk on these probabilities within the null space of two balancing constraints, the
source's word and document counts, until nearly all are 0 or 1. The landing phase rounds the rest.

Large sources run the flight phase in blocks, then pool the undecided rows for another round
(Chauvet, 2009), so a task holds one block at a time. Only ids and sizes are shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches, rebatch_by_key
from crestcast.llm.corpus import join_by_id, stored, text_or_empty
from crestcast.llm.words import WORD_PATTERN, mix64
from crestcast.operators.joins import broadcast_or_salted_join
from crestcast.operators.ranking import number_rows
from crestcast.settings import SEED

BLOCK_ROWS = 2048
LANDING_ROWS = 12

# The flight phase leaves the longest and shortest documents undecided. Hold out this many other
# rows per block so that the landing phase has typical sizes with which to balance the total.
_GROUNDED_ROWS = 8
_PROBABILITY_TOLERANCE = 1e-9
# In the landing phase, missing the word target by this fraction costs as much as being off by one
# document.
_WORD_TOLERANCE = 1e-4


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_copies: int,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for every row.

    Sizes are word counts, with 0 for null text. Sources are sorted by code point, nulls last, and
    assigned `weights` in order, cycling if there are fewer weights than sources. The overall target
    is `budget` times the total word count. Each source's target is capped at `max_copies` times its
    size, and the excess is redistributed to the other sources.

    Duplicate rows and rows with null ids are sampled like any other. The sample depends only on the
    rows and the seed, not on row order or partitioning.
    """
    if block_rows < 2 * LANDING_ROWS or min(weights) < 0:
        raise ValueError(
            f"weights must not be negative, nor blocks under {2 * LANDING_ROWS} rows"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes_df = stored(
        docs.select("doc_id", F.col("source").cast("string"), size), "sizes"
    )
    sources = _compute_source_targets(sizes_df, weights, budget, max_copies)
    row_bytes = F.octet_length("source_key") + 64
    max_source_rows, table_bytes = (
        sources.agg(F.max("rows"), F.sum(row_bytes)).fillna(0).first()
    )
    keyed_df = sizes_df.withColumn("source_key", _source_key())
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending_df = broadcast_or_salted_join(
        keyed_df, sources, ["source_key"], "inner", table_bytes
    ).drop("source_key")
    pending_df = pending_df.withColumns(
        {"whole": F.floor(rate), "chance": rate - F.floor(rate)}
    )

    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while max_source_rows > block_rows:
        round_df = stored(
            _sample_in_blocks(pending_df, block_rows, seed + len(decided_dfs)), "flight"
        )
        decided_dfs.append(round_df.filter(~is_undecided))
        max_undecided = F.ceil(F.col("rows") / block_rows) * LANDING_ROWS
        pending_df = round_df.filter(is_undecided).withColumn("rows", max_undecided)
        max_source_rows = math.ceil(max_source_rows / block_rows) * LANDING_ROWS
    sampled_df = _sample_in_blocks(pending_df, block_rows, seed + len(decided_dfs))
    for decided_df in decided_dfs:
        sampled_df = sampled_df.unionByName(decided_df)
    copies = (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    return sampled_df.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document per the plan, keeping all columns and adding a 1-based `copy_no`.

    Rows that share an id are treated as one document and their copies are summed. Rows with null
    ids are dropped. An existing `copy_no` column is replaced.
    """
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copy_no"))
    )
    joined_df = join_by_id(docs.drop("copy_no"), copy_counts, "inner")
    return joined_df.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copy_no")))


def run_flight_phase(
    block_ids: np.ndarray, sizes: np.ndarray, probs: np.ndarray, random_keys: np.ndarray
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most `LANDING_ROWS` per block remain undecided.

    Each step takes three undecided documents, for which the null space of the constraints is a
    line, and moves along it until a probability reaches a bound. The direction is chosen at random
    so that every probability keeps its expected value. Rows must be sorted by block, and
    `random_keys` holds a random 64-bit integer for each document.
    """
    probs = probs.copy()
    held_out = np.zeros(len(block_ids), bool)
    held_out[np.lexsort((random_keys, block_ids))] = (
        _block_positions(block_ids)[0] < _GROUNDED_ROWS
    )
    while True:
        is_decided = np.abs(probs - probs.round()) < _PROBABILITY_TOLERANCE
        probs[is_decided] = probs[is_decided].round()
        rows = np.flatnonzero(~is_decided & ~held_out)
        position, count = _block_positions(block_ids[rows])
        is_active = (count > LANDING_ROWS - _GROUNDED_ROWS) & (
            position < count - count % 3
        )
        triples = rows[is_active].reshape(-1, 3)
        if not len(triples):
            return probs
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward_step = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward_step = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        random_keys = mix64(random_keys + 1)
        is_forward = random_keys[triples[:, 0]] / 2**64 < backward_step / (
            forward_step + backward_step
        )
        probs[triples] = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )


def run_landing_phase(
    sizes: np.ndarray, probs: np.ndarray, random_keys: np.ndarray, target: float
) -> np.ndarray:
    """Round a few probabilities by sampling from all 0/1 outcomes, favouring balanced totals."""
    outcomes = np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes)) & 1
    deviation = outcomes - probs
    cost = (deviation @ sizes / (1 + _WORD_TOLERANCE * target)) ** 2 + deviation.sum(
        axis=1
    ) ** 2
    log_likelihood = np.log(np.where(outcomes, probs, 1 - probs)).sum(axis=1)
    noise = np.random.default_rng(random_keys.view(np.uint64)).gumbel(
        size=len(outcomes)
    )
    return outcomes[np.argmax(log_likelihood + noise - cost)]


def _block_positions(block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's position in its block and that block's size, given sorted `block_ids`."""
    starts, ends = (
        np.searchsorted(block_ids, block_ids, side) for side in ("left", "right")
    )
    return np.arange(len(block_ids)) - starts, ends - starts


def _source_key() -> Column:
    """Return a non-null join and sort key for `source` that orders the null source last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _compute_source_targets(
    sizes_df: DataFrame, weights: Sequence[float], budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's index, row count, size and target, collecting only global sums."""
    by_source = sizes_df.groupBy(_source_key().alias("source_key"))
    totals = by_source.agg(
        F.count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources, _ = number_rows(totals, ["source_key"], "source_no")
    weight = F.lit([*map(float, weights)])[F.col("source_no") % len(weights)]
    cap = F.col("source_size").cast("double") * max_copies
    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _sample_in_blocks(pending_df: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Run the flight phase per block, then the landing phase for sources that fit in one block."""
    columns = pending_df.columns

    def sample_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "block"):
            input_cols = ("block", "size", "chance", "lot", "rows", "target")
            block_ids, sizes, probs, random_keys, source_rows, targets = (
                batch[name].to_numpy() for name in input_cols
            )
            probs = run_flight_phase(block_ids, sizes, probs, random_keys)
            undecided = np.flatnonzero(
                (probs > 0) & (probs < 1) & (source_rows <= block_rows)
            )
            for rows in filter(
                len,
                np.split(undecided, np.flatnonzero(np.diff(block_ids[undecided])) + 1),
            ):
                probs[rows] = run_landing_phase(
                    sizes[rows], probs[rows], random_keys[rows], targets[rows[0]]
                )
            updated_probs = pa.array(probs)
            yield batch.select(columns).set_column(
                columns.index("chance"), "chance", updated_probs
            )

    random_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    block_id = F.shiftleft("source_no", 32) + F.pmod(
        random_key, F.ceil(F.col("rows") / block_rows)
    )
    partitioned_df = pending_df.withColumns(
        {"lot": random_key, "block": block_id}
    ).repartition("block")
    # Sort by size so that similar-sized documents exchange probability, deciding long ones early.
    sorted_df = partitioned_df.sortWithinPartitions(
        "block", F.desc("size"), "lot", "chance"
    )
    return sorted_df.mapInArrow(sample_partition, pending_df.schema.toNullable())
