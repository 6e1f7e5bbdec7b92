"""Tests for distributed training against a single-process reference implementation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crestcast.models import experiments, per_ticker, store, training
from crestcast.models.network import Network
from crestcast.models.shards import BLOCK_ROWS, packed
from crestcast.operators.splits import assign_shards_by_date, random_shards, time_split
from crestcast.queries import training as queries
from crestcast.settings import TrainingSchedule
from crestcast.sources.tables import SCHEMAS, create_small_df
from tests import brute_force
from tests.brute_force import to_sorted_pandas, to_matrix
from tests.support import assert_same_rows

SHORT_SCHEDULE = TrainingSchedule(shards=4, rounds=2, steps=3)
INITIAL_NETWORK = Network.random(seed=0)


def approx_weights(weights):
    return pytest.approx(weights, rel=1e-6, abs=1e-9)


def test_each_shard_takes_five_adam_steps(spark, odd_dir, features):
    expected = []
    for shard_no, shard_pdf in to_sorted_pandas(
        assign_shards_by_date(features)
    ).groupby("shard_no"):
        assert {
            (date - dt.date(1970, 1, 1)).days % 15 for date in shard_pdf.end_date
        } == {shard_no}
        weights, loss = brute_force.train_adam(
            INITIAL_NETWORK.weights, shard_pdf, steps=5
        )
        expected.append((shard_no, len(shard_pdf), loss, weights.tolist()))
    assert_same_rows(queries.fit_shards(spark, odd_dir), expected, tolerance=1e-6)


def test_loss_history_uses_averaged_weights_from_previous_round(
    spark, odd_dir, features
):
    samples_pdf = to_sorted_pandas(assign_shards_by_date(features))
    expected = []
    for completed_rounds in range(3):
        weights = brute_force.train(
            INITIAL_NETWORK.weights, samples_pdf, completed_rounds
        )
        for shard_no, shard_pdf in samples_pdf.groupby("shard_no"):
            _, loss = brute_force.train_adam(weights, shard_pdf, steps=5)
            expected.append((completed_rounds + 1, shard_no, len(shard_pdf), loss))
    assert_same_rows(
        queries.training_loss(spark, odd_dir, TrainingSchedule(rounds=3)),
        expected,
        1e-6,
    )


@pytest.mark.parametrize(
    "block_rows", [BLOCK_ROWS, 40], ids=["whole shards", "split shards"]
)
def test_whole_and_split_shards_match_reference_training(features, block_rows):
    sharded_df = random_shards(features, 3)
    cutoff = dt.date(2023, 11, 15)
    trials = [
        training.Trial(INITIAL_NETWORK),
        training.Trial(
            Network.random(hidden=4), learning_rate=0.1, ending_before=cutoff
        ),
        training.Trial(INITIAL_NETWORK, ending_before=dt.date(1900, 1, 1)),
    ]
    with packed(sharded_df, block_rows) as shards:
        assert shards.in_one_piece == (block_rows == BLOCK_ROWS)
        (default_trial, cutoff_trial, empty_trial), _ = training.train_round_with_fits(
            shards, trials, steps=3
        )

    pdf = to_sorted_pandas(sharded_df)
    assert default_trial.network.weights == approx_weights(
        brute_force.train(INITIAL_NETWORK.weights, pdf, 1, 3)
    )
    before_cutoff_pdf = pdf[pdf.end_date < cutoff]
    initial_weights = trials[1].network.weights
    expected = brute_force.train(
        initial_weights, before_cutoff_pdf, 1, 3, rate=0.1, hidden=4
    )
    assert cutoff_trial.network.weights == approx_weights(expected)
    assert empty_trial.network is INITIAL_NETWORK


def test_whole_and_split_shards_report_same_fits_with_zero_steps(features):
    def collect_fits(block_rows):
        with packed(assign_shards_by_date(features), block_rows) as shards:
            _, fits = training.train_round_with_fits(
                shards, [training.Trial(INITIAL_NETWORK)], steps=0
            )
        return [(*fit[:-1], fit.weights.tolist()) for fit in fits]

    whole_shard_fits = collect_fits(BLOCK_ROWS)
    assert len(whole_shard_fits) == 15
    assert collect_fits(16) == whole_shard_fits


@pytest.mark.parametrize("block_rows", [40, 2], ids=["few tasks", "many tasks"])
def test_split_shard_training_is_bitwise_reproducible(features, block_rows):
    def train_weights(df):
        with packed(random_shards(df, 3), block_rows) as shards:
            assert (shards.tasks > 32) == (block_rows == 2)
            partition_shards_df = shards.blocks.select(
                F.spark_partition_id(), "shard_no"
            ).distinct()
            assert partition_shards_df.count() < shards.tasks + 3
            return training.train_round_with_fits(
                shards, [training.Trial(INITIAL_NETWORK)], 1
            )[0][0].network.weights

    assert np.array_equal(
        train_weights(features), train_weights(features.repartition(3))
    )


def test_shards_above_collect_limit_are_averaged_on_executors(spark, features):
    sharded_df = random_shards(features, 2000)
    samples_pdf = to_sorted_pandas(sharded_df)
    assert samples_pdf.shard_no.nunique() > training.MAX_COLLECT_SHARDS
    with packed(sharded_df) as shards:
        run = training.train_with_checkpoints(
            shards, INITIAL_NETWORK, TrainingSchedule(rounds=1)
        )
    assert run.network.weights == approx_weights(
        brute_force.train(INITIAL_NETWORK.weights, samples_pdf, 1)
    )
    by_shard = samples_pdf.groupby("shard_no")
    losses = [
        (1, i, 5, len(pdf), brute_force.train_adam(INITIAL_NETWORK.weights, pdf, 5)[1])
        for i, pdf in by_shard
    ]
    assert_same_rows(run.losses(spark), losses, 1e-6)


def test_ten_steps_store_two_losses_per_shard_and_round(
    spark, odd_dir, features, tmp_path
):
    samples_pdf = to_sorted_pandas(assign_shards_by_date(time_split(features)))
    train_pdf = samples_pdf[samples_pdf.split == "train"]
    test_pdf = samples_pdf[samples_pdf.split == "test"]
    weights, expected = INITIAL_NETWORK.weights, []
    for round_no in (1, 2):
        prev_weights, weights = weights, brute_force.train(
            weights, train_pdf, 1, steps=10
        )
        test_mse = np.mean(brute_force.compute_residuals(weights, test_pdf) ** 2)
        expected += [
            (
                round_no,
                shard_no,
                step,
                len(pdf),
                brute_force.train_adam(prev_weights, pdf, step)[1],
                test_mse,
            )
            for shard_no, pdf in train_pdf.groupby("shard_no")
            for step in (5, 10)
        ]
    losses_df = queries.monitored_training(
        spark, odd_dir, str(tmp_path), TrainingSchedule(rounds=2, steps=10)
    )
    assert_same_rows(losses_df, expected, 1e-6)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/model/losses"), expected, 1e-6)
    assert store.load_network(
        spark, f"{tmp_path}/model/weights"
    ).weights == approx_weights(weights)


def test_unpersisting_cached_blocks_does_not_change_weights(features):
    with packed(assign_shards_by_date(features)) as shards:
        [cached_trial], _ = training.train_round_with_fits(
            shards, [training.Trial(INITIAL_NETWORK)], steps=2
        )
        shards.blocks.unpersist(blocking=True)
        [uncached_trial], _ = training.train_round_with_fits(
            shards, [training.Trial(INITIAL_NETWORK)], steps=2
        )
    assert np.array_equal(cached_trial.network.weights, uncached_trial.network.weights)


def test_training_is_bitwise_reproducible_regardless_of_partitioning(features):
    first, second = (
        training.train(df, INITIAL_NETWORK, SHORT_SCHEDULE)
        for df in (features, features.repartition(3))
    )
    assert np.array_equal(first.weights, second.weights)


@pytest.mark.parametrize(
    "schedule",
    [TrainingSchedule(rounds=0), TrainingSchedule(shards=2, rounds=1, steps=0)],
)
def test_zero_rounds_or_steps_leave_weights_unchanged(features, schedule):
    assert np.array_equal(
        training.train(features, INITIAL_NETWORK, schedule).weights,
        INITIAL_NETWORK.weights,
    )


def test_train_regressor_saves_and_returns_weights(spark, odd_dir, features, tmp_path):
    weights_df = queries.train_regressor(spark, odd_dir, str(tmp_path), SHORT_SCHEDULE)
    expected = brute_force.train(
        INITIAL_NETWORK.weights, to_sorted_pandas(random_shards(features, 4)), 2, 3
    )
    assert_same_rows(weights_df, list(enumerate(expected.tolist(), 1)), tolerance=1e-6)
    assert store.load_network(spark, str(tmp_path)).weights == approx_weights(expected)


def test_resumed_run_skips_completed_rounds_and_reruns_partial_round(
    spark, features, tmp_path
):
    round_log = store.RoundLog(spark, str(tmp_path))
    with packed(assign_shards_by_date(features)) as shards:
        full_run = training.train_with_checkpoints(
            shards, INITIAL_NETWORK, TrainingSchedule(rounds=3), round_log
        )
        assert full_run.resumed_after == 0
        (tmp_path / "round-000003/_SUCCESS").unlink()
        checkpoint_files = sorted((tmp_path / "round-000002").iterdir())
        resumed_run = training.train_with_checkpoints(
            shards, INITIAL_NETWORK, TrainingSchedule(rounds=3), round_log
        )
    assert resumed_run.resumed_after == 2
    assert sorted((tmp_path / "round-000002").iterdir()) == checkpoint_files
    assert np.array_equal(resumed_run.network.weights, full_run.network.weights)
    assert_same_rows(resumed_run.losses(spark), full_run.losses(spark), tolerance=0)


def test_missing_or_corrupt_model_error_includes_model_name(spark):
    rows = [("short", [1.0, 2.0]), ("holed", [None] * 5251)]
    models_df = create_small_df(spark, rows, SCHEMAS["model_weights"])
    with pytest.raises(LookupError, match="'served' is missing"):
        store.find_network(models_df, "served")
    with pytest.raises(ValueError, match="'short' is unusable.*5251 weights, not 2"):
        store.find_network(models_df, "short")
    with pytest.raises(ValueError, match="'holed' is unusable.*null"):
        store.find_network(models_df, "holed")


@pytest.fixture(scope="module")
def sides(features):
    samples_pdf = to_sorted_pandas(
        random_shards(time_split(features), SHORT_SCHEDULE.shards)
    )
    return (
        samples_pdf[samples_pdf.split == "train"],
        samples_pdf[samples_pdf.split == "test"],
    )


def test_news_ablation_compares_against_zeroed_news_features(features, sides):
    def evaluate_variant(variant, feature_mask):
        train_pdf, test_pdf = (
            pdf.assign(features=list(to_matrix(pdf) * feature_mask)) for pdf in sides
        )
        residuals = brute_force.compute_residuals(
            brute_force.train(INITIAL_NETWORK.weights, train_pdf, 2, 3), test_pdf
        )
        mse = np.mean(residuals**2)
        metrics = (
            mse,
            np.abs(residuals).mean(),
            mse**0.5,
            1 - mse / np.var(test_pdf.label),
        )
        return variant, len(train_pdf), len(test_pdf), *metrics

    prices_only_mask = np.r_[np.ones(31), np.zeros(20), 1]
    expected = [
        evaluate_variant("with_news", 1),
        evaluate_variant("prices_only", prices_only_mask),
    ]
    assert_same_rows(
        experiments.run_news_ablation(features, INITIAL_NETWORK, SHORT_SCHEDULE),
        expected,
        1e-6,
    )


def test_tuning_saves_trial_with_lowest_mse(spark, features, sides, tmp_path):
    train_pdf, test_pdf = sides
    trials = experiments.tune_hyperparameters(
        features, str(tmp_path), (3, 8), (0.001, 0.01), SHORT_SCHEDULE
    ).collect()
    assert [row[:3] for row in trials] == [
        (1, 3, 0.001),
        (2, 3, 0.01),
        (3, 8, 0.001),
        (4, 8, 0.01),
    ]
    for trial in trials:
        hidden_width = trial.hidden_width
        learning_rate = trial.learning_rate
        initial_weights = Network.random(hidden=hidden_width).weights
        weights = brute_force.train(
            initial_weights, train_pdf, 2, 3, rate=learning_rate, hidden=hidden_width
        )
        assert trial.mse == pytest.approx(
            np.mean(brute_force.compute_residuals(weights, test_pdf, hidden_width) ** 2)
        )
        assert trial.best == (trial.mse == min(row.mse for row in trials))
        if trial.best:
            assert store.load_network(spark, str(tmp_path)).weights == approx_weights(
                weights
            )
            assert (
                spark.read.parquet(str(tmp_path)).first().learning_rate == learning_rate
            )


def test_walk_forward_folds_train_only_on_earlier_quarters(features):
    samples_pdf = to_sorted_pandas(random_shards(features, SHORT_SCHEDULE.shards))
    quarters = (
        pd.to_datetime(samples_pdf.end_date) + pd.Timedelta(days=1)
    ).dt.to_period("Q")
    expected = []
    for quarter in sorted(set(quarters))[1:][-3:]:
        train_pdf, test_pdf = (
            samples_pdf[quarters < quarter],
            samples_pdf[quarters == quarter],
        )
        weights = brute_force.train(INITIAL_NETWORK.weights, train_pdf, 2, 3)
        test_pdf = test_pdf.assign(
            predicted=brute_force.forward(weights, to_matrix(test_pdf))
        )
        quarter_start = quarter.start_time.date()
        expected += [
            (
                row.ticker,
                row.end_date,
                quarter_start,
                len(train_pdf),
                row.label,
                row.predicted,
            )
            for row in test_pdf.itertuples()
        ]
    assert_same_rows(
        experiments.walk_forward(features, INITIAL_NETWORK, 3, SHORT_SCHEDULE),
        expected,
        1e-6,
    )


def test_per_ticker_models_train_only_on_their_own_rows(features):
    models_df = per_ticker.fit_per_ticker(
        features.where("ticker <> 'FLAT'"), INITIAL_NETWORK, steps=4
    )
    predictions_pdf = to_sorted_pandas(
        per_ticker.predict_per_ticker(features, models_df, INITIAL_NETWORK)
    )
    for ticker, ticker_pdf in to_sorted_pandas(features).groupby("ticker"):
        predicted = predictions_pdf.predicted[
            predictions_pdf.ticker == ticker
        ].to_numpy()
        if ticker == "FLAT":
            assert np.isnan(predicted).all()
        else:
            weights, _ = brute_force.train_adam(INITIAL_NETWORK.weights, ticker_pdf, 4)
            assert predicted == approx_weights(
                brute_force.forward(weights, to_matrix(ticker_pdf))
            )
