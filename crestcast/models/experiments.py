"""Experiments that train several networks and evaluate them on later, held-out samples.

Each experiment scans its features several times, so they should be stored or checkpointed.
"""

import datetime as dt
import itertools
import math
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.functions.metrics import error_metrics
from crestcast.models.inference import prediction_array_column
from crestcast.models.network import Network
from crestcast.models.store import save_network
from crestcast.models.training import Trial, train_trials
from crestcast.operators.samples import SAMPLE_KEY
from crestcast.operators.splits import side, time_split
from crestcast.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_SPEC,
    SampleSpec,
    TrainingSchedule,
)
from crestcast.sources.tables import create_small_df


def run_news_ablation(
    features: DataFrame,
    initial_network: Network,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare error metrics for a network with news features and one with them zeroed out."""
    variants = {
        "with_news": Trial(initial_network, schedule.learning_rate),
        "prices_only": Trial(
            initial_network, schedule.learning_rate, blanked=spec.news_positions
        ),
    }
    _, scores = train_and_score(features, list(variants.values()), schedule, spec)
    variant = F.element_at(F.lit(list(variants)), F.col("trial_no"))
    return scores.select(variant.alias("variant"), *scores.columns[1:])


def tune_hyperparameters(
    features: DataFrame,
    best_model_path: str,
    hidden_widths: Sequence[int] = (25, 50),
    learning_rates: Sequence[float] = (0.001, 0.01),
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Grid-search hidden width and learning rate, and save the best network with its settings."""
    trials = [
        Trial(Network.random(spec.width, width, schedule.seed), rate)
        for width, rate in itertools.product(hidden_widths, learning_rates)
    ]
    networks, scores_df = train_and_score(features, trials, schedule, spec)
    scores = sorted(
        scores_df.select("trial_no", "train_rows", "test_rows", "mse", "r2").collect()
    )
    errors = [math.inf if score.mse is None else score.mse for score in scores]
    best_index = errors.index(min(errors))

    spark = features.sparkSession
    best_schedule = replace(schedule, learning_rate=trials[best_index].learning_rate)
    save_network(spark, networks[best_index], best_model_path, **asdict(best_schedule))
    return create_small_df(
        spark,
        [
            (
                i + 1,
                trial.network.hidden,
                trial.learning_rate,
                *scores[i][1:],
                i == best_index,
            )
            for i, trial in enumerate(trials)
        ],
        "trial_no int, hidden_width int, learning_rate double, train_rows bigint, "
        "validation_rows bigint, mse double, r2 double, best boolean",
    )


def train_and_score(
    features: DataFrame,
    trials: Sequence[Trial],
    schedule: TrainingSchedule,
    spec: SampleSpec,
) -> tuple[list[Network], DataFrame]:
    """Train and evaluate the trials on a chronological train/test split.

    Returns the networks and, per 1-based `trial_no`, `train_rows`, `test_rows` and the metrics.
    """
    split_df = time_split(features, spec=spec)
    train_df = side(split_df, "train")
    networks = train_trials(train_df, trials, schedule)
    predictions = side(split_df, "test").select(
        F.col("label").alias("actual"),
        F.posexplode(prediction_array_column(networks)).alias("at", "predicted"),
    )
    # Add a null row per trial so that trials with no test rows still appear. Metrics ignore nulls.
    trial_indices = create_small_df(
        features.sparkSession, [(i,) for i in range(len(trials))], "at int"
    )
    by_trial = predictions.unionByName(trial_indices, allowMissingColumns=True).groupBy(
        (F.col("at") + 1).alias("trial_no")
    )
    train_rows = F.lit(train_df.count()).cast("bigint").alias("train_rows")
    test_rows = F.count("actual").alias("test_rows")
    return networks, by_trial.agg(train_rows, test_rows, *error_metrics())


def walk_forward(
    features: DataFrame,
    initial_network: Network,
    num_quarters: int = 4,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    spec: SampleSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Predict each of the latest quarters with a network trained only on earlier target dates."""
    target_date = F.date_add("end_date", spec.horizon)
    with_folds = features.withColumn("fold_start", F.trunc(target_date, "quarter"))
    fold_sizes = dict(sorted(with_folds.groupBy("fold_start").count().collect()))
    train_sizes = zip(
        list(fold_sizes)[1:], itertools.accumulate(fold_sizes.values()), strict=False
    )
    folds = list(train_sizes)[-num_quarters:]

    horizon = dt.timedelta(days=spec.horizon)
    trials = [
        Trial(initial_network, schedule.learning_rate, fold_start - horizon)
        for fold_start, _ in folds
    ]
    networks = train_trials(features, trials, schedule) if folds else []

    folds_df = create_small_df(
        features.sparkSession,
        [(*fold, i) for i, fold in enumerate(folds)],
        "fold_start date, train_rows bigint, fold_no int",
    )
    return with_folds.join(F.broadcast(folds_df), "fold_start").select(
        *SAMPLE_KEY,
        "fold_start",
        "train_rows",
        F.col("label").alias("actual"),
        F.get(prediction_array_column(networks), "fold_no").alias("predicted"),
    )
