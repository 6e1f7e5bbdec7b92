"""Distributed training with local steps and parameter averaging (McDonald, Hall and Mann, 2010).

In each round, every shard runs a few full-batch Adam steps from the same weights, and the
unweighted mean of the results initializes the next round. There are two execution strategies,
whose results differ only by floating-point rounding:

- If every shard is a single block, its task runs all the steps: one Spark job per round.
- Otherwise, each task sums the gradients of its blocks, and these are aggregated per shard: one
  job per step, which can use the whole cluster regardless of the number of shards.

Multiple trials train in the same jobs, so they share one scan of the samples. Only weights are
collected from the executors: one vector per trial and shard, or just their mean when there are
very many small shards.
"""

import datetime as dt
import itertools
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from crestcast.models.network import AdamOptimizer, ErrorSums, Network, ErrorAccumulator
from crestcast.models.shards import PackedTile, Shards, packed, read_tiles
from crestcast.models.store import TrainingRound, RoundLog
from crestcast.models.sums import KeyedVectors, sum_vectors
from crestcast.operators.splits import random_shards
from crestcast.settings import DEFAULT_SCHEDULE, TrainingSchedule
from crestcast.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Limit on single-block shards whose weights are collected individually; about 10 MB per trial at
# the default size.
MAX_COLLECT_SHARDS = 256
# A run records the loss before every fifth local step.
RECORDED_STEPS = 5

_FIT_SCHEMA = pa.schema(
    {
        "trial_no": pa.int32(),
        "shard_no": pa.int32(),
        "samples": pa.int64(),
        "mse": pa.list_(pa.float64()),
        "mae": pa.list_(pa.float64()),
        "weights": pa.binary(),
    }
)
_LOSS_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "shard_no": pa.int32(),
        "step_no": pa.int32(),
        "samples": pa.int64(),
        "loss": pa.float64(),
    }
)


@dataclass(frozen=True)
class Trial:
    """A network and its training configuration.

    Attributes:
        network: the network with its current weights.
        learning_rate: Adam's step size.
        ending_before: if set, train only on samples that end before this date.
        blanked: indices of the features that are masked to 0.
        needs_mae: whether MAE is also required after the first step. This needs a full pass over
            the samples at every step; if False, those MAE values may be NaN.
    """

    network: Network
    learning_rate: float = DEFAULT_SCHEDULE.learning_rate
    ending_before: dt.date | None = None
    blanked: range = range(0)
    needs_mae: bool = True

    @property
    def uses_moments(self) -> bool:
        """Whether tile-level moments are sufficient to train this trial."""
        return not self.needs_mae and self.ending_before is None


class ShardFit(NamedTuple):
    """One shard's result for a trial and round. `mse` and `mae` are measured before each step."""

    trial_no: int
    shard_no: int
    samples: int
    mse: list[float]
    mae: list[float]
    weights: np.ndarray

    @property
    def loss(self) -> float | None:
        """The mean squared error just before the last step."""
        return self.mse[-1] if self.mse else None

    def recorded_losses(self) -> np.ndarray:
        """Return a flat array of `shard_no`, `step_no`, `samples` and `loss` per recorded step."""
        steps = range(RECORDED_STEPS, len(self.mse) + 1, RECORDED_STEPS)
        return np.ravel(
            [(self.shard_no, step, self.samples, self.mse[step - 1]) for step in steps]
        )


def train(
    features: DataFrame,
    initial_network: Network,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> Network:
    """Train one network on all the feature rows, shuffled once into random shards."""
    return train_trials(
        features, [Trial(initial_network, schedule.learning_rate)], schedule
    )[0]


def train_trials(
    features: DataFrame,
    trials: Sequence[Trial],
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> list[Network]:
    """Train multiple networks together on the same random shards."""
    trials = [replace(trial, needs_mae=False) for trial in trials]
    with packed(random_shards(features, schedule.shards, schedule.seed)) as shards:
        for round_no in range(1, schedule.rounds + 1):
            trials, _ = train_round(shards, trials, schedule.steps, round_no)
    return [trial.network.ignoring(trial.blanked) for trial in trials]


class TrainingRun(NamedTuple):
    """The final network, all rounds, and the last round checkpointed by a previous attempt."""

    network: Network
    rounds: list[TrainingRound]
    resumed_after: int

    def losses(self, spark: SparkSession) -> DataFrame:
        """Return each shard's `samples` and its `loss` before every fifth step of each round."""
        round_losses = [
            np.insert(result.losses, 0, result.round_no, axis=1)
            for result in self.rounds
        ]
        columns = np.vstack([np.empty((0, len(_LOSS_SCHEMA))), *round_losses]).T
        return spark.createDataFrame(
            pa.table([*columns], _LOSS_SCHEMA.names).cast(_LOSS_SCHEMA)
        )


def train_with_checkpoints(
    shards: Shards,
    initial_network: Network,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    round_log: RoundLog | None = None,
) -> TrainingRun:
    """Train and return all rounds. If `round_log` is set, resume from it and save each round."""
    rounds = round_log.load(up_to=schedule.rounds) if round_log else []
    resumed_after, network = rounds[-1][:2] if rounds else (0, initial_network)
    trials = [Trial(network, schedule.learning_rate, needs_mae=False)]
    for round_no in range(resumed_after + 1, schedule.rounds + 1):
        trials, losses = train_round(shards, trials, schedule.steps, round_no)
        rounds.append(TrainingRound(round_no, trials[0].network, losses))
        if round_log:
            round_log.save(rounds[-1])
    return TrainingRun(trials[0].network, rounds, resumed_after)


def train_with_loss_history(
    shards: Shards,
    initial_network: Network,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Train a network and return `samples` and `loss` per round and shard."""
    trials = [Trial(initial_network, schedule.learning_rate, needs_mae=False)]
    losses = []
    for round_no in range(1, schedule.rounds + 1):
        trials, fits = train_round_with_fits(shards, trials, schedule.steps, round_no)
        losses += [(round_no, fit.shard_no, fit.samples, fit.loss) for fit in fits]
    schema = "round_no int, shard_no int, samples bigint, loss double"
    return create_small_df(shards.blocks.sparkSession, losses, schema)


def fits_to_df(spark: SparkSession, fits: Iterable[ShardFit]) -> DataFrame:
    """Convert the shard fits of one trial and round to a DataFrame."""
    rows = [(fit.shard_no, fit.samples, fit.loss, fit.weights) for fit in fits]
    schema = "shard_no int, samples bigint, loss double, weights array<double>"
    return create_small_df(spark, rows, schema)


def train_round(
    shards: Shards, trials: Sequence[Trial], steps: int, round_no: int = 1
) -> tuple[list[Trial], np.ndarray]:
    """Run one round and return the updated trials and the first trial's recorded losses.

    With many shards, the weights are aggregated in Spark instead of on the driver.
    """

    def emit_weights_and_losses(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for fit in _fit_blocks(batches, trials, steps):
            yield fit.trial_no, np.hstack([1, fit.weights])
            if not fit.trial_no:
                yield len(trials) + fit.shard_no, fit.recorded_losses()

    if len(shards.sizes) <= MAX_COLLECT_SHARDS or not shards.in_one_piece:
        updated_trials, fits = train_round_with_fits(shards, trials, steps, round_no)
        losses = [fit.recorded_losses() for fit in fits if not fit.trial_no]
    else:
        totals = sum_vectors(shards.blocks, emit_weights_and_losses, shards.tasks)
        losses = [totals.pop(key) for key in sorted(totals) if key >= len(trials)]
        updated_trials = _apply_mean_weights(
            trials, {key: total[1:] / total[0] for key, total in totals.items()}
        )
    return updated_trials, np.reshape(losses, (-1, 4))


def train_round_with_fits(
    shards: Shards, trials: Sequence[Trial], steps: int, round_no: int = 1
) -> tuple[list[Trial], list[ShardFit]]:
    """Run one round and return the updated trials and the shard fits that were averaged.

    Shards with no samples for a trial are excluded from its average. A trial with no samples at
    all is returned unchanged.
    """
    fit_shards = _fit_within_tasks if shards.in_one_piece else _fit_across_tasks
    fits = fit_shards(shards, trials, steps) if shards.sizes else []
    fits.sort(key=attrgetter("trial_no", "shard_no"))
    mean_weights = {}
    for trial_no, trial_fits in itertools.groupby(fits, key=attrgetter("trial_no")):
        weights, losses = zip(
            *((fit.weights, fit.loss) for fit in trial_fits), strict=True
        )
        mean_weights[trial_no] = np.mean(weights, axis=0)
        log.debug(
            "losses of trial %d in training round %d: %s", trial_no, round_no, losses
        )
    return _apply_mean_weights(trials, mean_weights), fits


def _apply_mean_weights(
    trials: Sequence[Trial], mean_weights: dict[int, np.ndarray]
) -> list[Trial]:
    if not all(np.isfinite(mean).all() for mean in mean_weights.values()):
        raise FloatingPointError(
            "the weights overflowed; look for extreme prices in the samples"
        )
    return [
        (
            replace(trial, network=trial.network.with_weights(mean_weights[i]))
            if i in mean_weights
            else trial
        )
        for i, trial in enumerate(trials)
    ]


def _fit_within_tasks(
    shards: Shards, trials: Sequence[Trial], steps: int
) -> list[ShardFit]:
    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit in _fit_blocks(batches, trials, steps):
            row = fit._asdict() | {"weights": fit.weights.tobytes()}
            yield pa.RecordBatch.from_pylist([row], _FIT_SCHEMA)

    fits_df = shards.blocks.mapInArrow(fit_partition, from_arrow_schema(_FIT_SCHEMA))
    return [
        ShardFit(*row[:-1], np.frombuffer(row.weights)) for row in fits_df.collect()
    ]


def _fit_blocks(
    batches: Iterable[pa.RecordBatch], trials: Sequence[Trial], steps: int
) -> Iterator[ShardFit]:
    """Run all steps of every trial on each block within a task. Each block is a whole shard."""
    for shard_no, shard_tiles in itertools.groupby(
        read_tiles(batches), key=attrgetter("shard_no")
    ):
        for trial_no, optimizer in enumerate(
            _optimize_trials(list(shard_tiles), trials, steps)
        ):
            if optimizer.rows:
                yield _to_shard_fit(trial_no, shard_no, optimizer)


def _optimize_trials(
    tiles: Sequence[PackedTile], trials: Sequence[Trial], steps: int
) -> list[AdamOptimizer]:
    bounds = np.array(
        [[tile.blanking(trial.blanked).bounds for tile in tiles] for trial in trials]
    )
    has_moments = any(tile.moments.size for tile in tiles)

    def accumulate_step(
        networks: list[Network], previous: list[ErrorAccumulator | None], step: int
    ) -> list[ErrorAccumulator]:
        accumulators = []
        use_moments_next_step = has_moments and step + 1 < steps
        for i, trial in enumerate(trials):
            accumulators.append(
                ErrorAccumulator(
                    networks[i],
                    previous[i],
                    use_moments_next_step and trial.uses_moments,
                )
            )
            accumulators[i].expect(bounds[i])
        return _accumulate_errors(tiles, trials, accumulators)

    accumulators = accumulate_step(
        [trial.network for trial in trials], [None] * len(trials), 0
    )
    optimizers = [
        AdamOptimizer(trial.network, accumulator.rows, trial.learning_rate)
        for trial, accumulator in zip(trials, accumulators, strict=True)
    ]
    for step in range(steps):
        if step:
            accumulators = accumulate_step(
                [optimizer.network for optimizer in optimizers], accumulators, step
            )
        for optimizer, accumulator in zip(optimizers, accumulators, strict=True):
            if optimizer.rows:
                optimizer.step(accumulator.sums())
    return optimizers


def _accumulate_errors(
    tiles: Iterable[PackedTile],
    trials: Sequence[Trial],
    accumulators: list[ErrorAccumulator],
) -> list[ErrorAccumulator]:
    """Accumulate each trial's errors on its samples, unpacking tiles on demand, one at a time."""
    for packed_tile in tiles:
        cached_tile = None
        for trial, accumulator in zip(trials, accumulators, strict=True):
            tile = packed_tile.blanking(trial.blanked)
            if accumulator.add_moments(
                tile.inputs, tile.moments, tile.bounds, tile.pick
            ):
                continue
            if tile is not cached_tile:
                cached_tile, samples = tile, tile.unpack()
            filtered = samples.ending_before(trial.ending_before)
            accumulator.add_values(
                filtered.inputs, filtered.values, filtered.labels, filtered.bounds
            )
    return accumulators


def _fit_across_tasks(
    shards: Shards, trials: Sequence[Trial], steps: int
) -> list[ShardFit]:
    optimizers: dict[tuple[int, int], AdamOptimizer] = {}
    # Even with zero steps, one pass is needed to count the samples per trial and shard.
    for _ in range(max(steps, 1)):
        local_weights = {
            key: optimizer.network.weights for key, optimizer in optimizers.items()
        }
        for key, (row_count, sums) in _compute_error_sums(
            shards, trials, local_weights
        ).items():
            trial = trials[key[0]]
            optimizer = optimizers.setdefault(
                key, AdamOptimizer(trial.network, row_count, trial.learning_rate)
            )
            if steps:
                optimizer.step(sums)
    return [_to_shard_fit(*key, optimizer) for key, optimizer in optimizers.items()]


def _compute_error_sums(
    shards: Shards,
    trials: Sequence[Trial],
    local_weights: dict[tuple[int, int], np.ndarray],
) -> dict[tuple[int, int], tuple[int, ErrorSums]]:
    """Return the row count and error sums per trial and shard.

    Errors are evaluated at `local_weights`, falling back to the trial's weights.
    """
    broadcast_weights = shards.blocks.sparkSession.sparkContext.broadcast(local_weights)

    def emit_partial_sums(batches: Iterable[pa.RecordBatch]) -> KeyedVectors:
        for shard_no, shard_tiles in itertools.groupby(
            read_tiles(batches), key=attrgetter("shard_no")
        ):
            networks = [
                trial.network.with_weights(
                    broadcast_weights.value.get((i, shard_no), trial.network.weights)
                )
                for i, trial in enumerate(trials)
            ]
            for trial_no, accumulator in enumerate(
                _accumulate_errors(
                    shard_tiles, trials, [*map(ErrorAccumulator, networks)]
                )
            ):
                yield shard_no * len(trials) + trial_no, np.hstack(
                    [accumulator.rows, *accumulator.sums()]
                )

    try:
        totals = sum_vectors(shards.blocks, emit_partial_sums, shards.tasks)
    finally:
        broadcast_weights.destroy()
    sums_by_trial_shard = {}
    for key, total in totals.items():
        shard_no, trial_no = divmod(key, len(trials))
        (row_count, squared_error, absolute_error), gradient = np.split(total, [3])
        if row_count:
            sums_by_trial_shard[trial_no, shard_no] = int(row_count), ErrorSums(
                squared_error, absolute_error, gradient
            )
    return sums_by_trial_shard


def _to_shard_fit(trial_no: int, shard_no: int, optimizer: AdamOptimizer) -> ShardFit:
    weights = optimizer.network.weights
    return ShardFit(
        trial_no, shard_no, optimizer.rows, optimizer.mse, optimizer.mae, weights
    )
