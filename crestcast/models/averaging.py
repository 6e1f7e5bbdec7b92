"""Weight averaging and divergence metrics for stored per-shard model states across training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.arrays import evaluate_once, total
from crestcast.models.network import HIDDEN_WIDTH, count_weights
from crestcast.session import get_shuffle_partitions
from crestcast.settings import DEFAULT_SPEC

ROUND_KEY = ["run_id", "round_no"]
STATE_KEY = [*ROUND_KEY, "shard_no"]

_DEFAULT_SIZE = count_weights(DEFAULT_SPEC.width, HIDDEN_WIDTH)

# Partition each training round's states by shard group. A group is aggregated within one task,
# while a round with many shards is still spread across many tasks.
_SHARD_GROUP_KEY = [*ROUND_KEY, "lot_no"]
_SHARDS_PER_GROUP = 64


def average_states(states: DataFrame, size: int = _DEFAULT_SIZE) -> DataFrame:
    """Average the valid states per run and round, counting valid `shards` and `rejected` ones.

    A state is valid if it has exactly `size` weights, all finite. Duplicate rows are counted once.
    """
    return _average_weights(_deduplicate_states(states, size))


def failed_rounds(averages: DataFrame) -> DataFrame:
    """Return the training rounds with no valid states, each with an `error` message."""
    error = F.format_string("none of the %d shard states is usable", "rejected")
    return averages.filter(F.col("shards") == 0).select(
        *ROUND_KEY, error.alias("error")
    )


def compute_divergence(states: DataFrame, size: int = _DEFAULT_SIZE) -> DataFrame:
    """Return each valid state's Euclidean `distance` and maximum deviation from its round mean."""
    deduplicated = _deduplicate_states(states, size)
    means = _average_weights(deduplicated).select(
        *ROUND_KEY, F.col("weights").alias("mean")
    )
    replicated_means = means.join(
        _with_shard_group(states).select(*_SHARD_GROUP_KEY).distinct(), ROUND_KEY
    )
    abs_diffs = evaluate_once(
        F.zip_with("weights", "mean", lambda weight, mean: F.abs(weight - mean))
    )
    state_diffs = deduplicated.join(replicated_means, _SHARD_GROUP_KEY).select(
        *STATE_KEY, abs_diffs.alias("gaps")
    )
    return state_diffs.filter(F.col("gaps").isNotNull()).select(
        *STATE_KEY,
        F.sqrt(total(F.transform("gaps", lambda diff: diff * diff))).alias("distance"),
        F.array_max("gaps").alias("max_gap"),
    )


def _deduplicate_states(states: DataFrame, size: int) -> DataFrame:
    """Deduplicate states by run, round and shard, setting invalid `weights` to null."""
    weights = F.col("weights")
    is_valid = (
        (F.array_size(weights) == size)
        # `array_contains` returns null rather than false when the array contains a null.
        & ~F.array_contains(weights, F.lit(float("-inf")).cast("float"))
        & (F.array_max(weights) < float("inf"))
    )
    validated = states.select(*STATE_KEY, F.when(is_valid, weights).alias("weights"))
    partitioned = _with_shard_group(validated).repartition(
        get_shuffle_partitions(states.sparkSession), *_SHARD_GROUP_KEY
    )
    return partitioned.dropDuplicates([*_SHARD_GROUP_KEY, "shard_no"])


def _with_shard_group(states: DataFrame) -> DataFrame:
    return states.withColumn("lot_no", F.floor(F.col("shard_no") / _SHARDS_PER_GROUP))


def _average_weights(deduplicated: DataFrame) -> DataFrame:
    """Compute the element-wise mean of the weights for each round.

    A rejected state explodes to one row with a null position, so the same aggregation counts it.
    """
    exploded = deduplicated.select(
        *ROUND_KEY, F.posexplode_outer("weights").alias("position", "weight")
    )
    position_stats = exploded.groupBy(*ROUND_KEY, "position").agg(
        F.avg("weight").alias("mean"), F.count("*").alias("states")
    )
    position = F.col("position")
    num_states = F.col("states")
    means = F.sort_array(
        F.collect_list(F.when(position.isNotNull(), F.struct(position, "mean")))
    )
    return position_stats.groupBy(*ROUND_KEY).agg(
        F.sum(F.when(position == 0, num_states).otherwise(0)).alias("shards"),
        F.sum(F.when(position.isNull(), num_states).otherwise(0)).alias("rejected"),
        F.when(F.count(position) > 0, means["mean"]).alias("weights"),
    )
