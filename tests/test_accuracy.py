"""Test that models trained on their full schedules generalize to held-out data."""

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from crestcast.models.store import load_network
from crestcast.queries import classifiers, experiments, samples, training
from tests import brute_force
from tests.brute_force import to_sorted_pandas, to_matrix, r2

pytestmark = pytest.mark.slow

FULL_RUNS = [
    experiments.walk_forward_validation,
    experiments.tune_regressor,
    experiments.news_value_test,
    training.forecast_end_to_end,
    training.monitored_training,
    training.train_regressor,
    training.training_loss,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Run the full training jobs and return a function that looks up each query's result.

    The jobs run concurrently because a single job leaves most cores idle.
    """
    with ThreadPoolExecutor(len(FULL_RUNS)) as pool:
        futures = {query: pool.submit(query, spark, data_dir) for query in FULL_RUNS}
    return lambda query: futures[query].result()


def test_train_and_evaluate_predicts_test_split(spark, data_dir, tmp_path):
    predictions_pdf = to_sorted_pandas(
        training.train_and_evaluate(spark, data_dir, str(tmp_path))
    )
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert predictions_pdf.predicted[predictions_pdf.split == "train"].isna().all()
    assert r2(test_pdf.actual, test_pdf.predicted) >= 0.7

    weights = load_network(spark, f"{tmp_path}/model/weights").weights
    test_features = to_matrix(
        to_sorted_pandas(samples.assemble_features(spark, data_dir))
    )[test_pdf.index]
    assert test_pdf.predicted.to_numpy() == pytest.approx(
        brute_force.forward(weights, test_features)
    )
    report = spark.read.parquet(f"{tmp_path}/model/report").first()
    assert report[:3] == (
        len(predictions_pdf) - len(test_pdf),
        len(test_pdf),
        len(test_pdf),
    )
    assert report.r2 == pytest.approx(r2(test_pdf.actual, test_pdf.predicted))
    series_pdf = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/model/series"))
    assert np.array_equal(series_pdf.sample_index, series_pdf.index)
    assert np.array_equal(series_pdf.predicted, test_pdf.predicted)


def test_regressor_fits_full_training_set(spark, data_dir, result_of):
    weights = np.array(sorted(result_of(training.train_regressor).collect()))[:, 1]
    samples_pdf = to_sorted_pandas(samples.assemble_features(spark, data_dir))
    assert (
        r2(samples_pdf.label, brute_force.forward(weights, to_matrix(samples_pdf)))
        >= 0.7
    )


@pytest.mark.parametrize("query", [training.training_loss, training.monitored_training])
def test_loss_decreases_over_full_training_run(result_of, query):
    loss_pdf = result_of(query).toPandas()
    assert set(loss_pdf.round_no) == set(range(1, 101))
    assert np.isfinite(loss_pdf.to_numpy()).all()
    assert (
        loss_pdf.loss[loss_pdf.round_no > 90].mean()
        < loss_pdf.loss[loss_pdf.round_no <= 10].mean()
    )


def test_end_to_end_forecast_meets_r2_threshold(result_of):
    report = result_of(training.forecast_end_to_end).first()
    assert (
        report.window_rows == report.sample_rows == report.train_rows + report.test_rows
    )
    assert report.mae <= report.rmse == pytest.approx(report.mse**0.5)
    assert report.r2 >= 0.7


def test_networks_with_and_without_news_generalize_to_later_samples(result_of):
    with_news, prices_only = result_of(experiments.news_value_test).collect()
    assert min(with_news.r2, prices_only.r2) >= 0.7


def test_walk_forward_validation_meets_r2_threshold(result_of):
    predictions_pdf = to_sorted_pandas(result_of(experiments.walk_forward_validation))
    assert predictions_pdf.fold_start.nunique() == 4
    assert r2(predictions_pdf.actual, predictions_pdf.predicted) >= 0.6


def test_best_tuned_network_generalizes_to_later_samples(result_of):
    assert result_of(experiments.tune_regressor).where("best").first().r2 >= 0.8


def test_per_ticker_models_generalize_to_later_samples(spark, data_dir, tmp_path):
    predictions_pdf = to_sorted_pandas(
        experiments.per_ticker_models(spark, data_dir, str(tmp_path))
    )
    r2_by_split = {
        split: r2(group.actual, group.predicted)
        for split, group in predictions_pdf.groupby("split")
    }
    assert r2_by_split["train"] >= 0.8
    assert r2_by_split["test"] >= 0.7
    assert spark.read.parquet(str(tmp_path)).count() == predictions_pdf.ticker.nunique()


def test_direction_classifier_beats_chance(spark, tmp_path):
    # The effect is small, so the largest dataset is needed to distinguish it from noise.
    large_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = experiments.direction_classifier(
        spark, large_data_dir, str(tmp_path)
    )
    test_pdf = to_sorted_pandas(predictions_df.where("split = 'test'"))
    auc = brute_force.auc(test_pdf.rose.to_numpy(), test_pdf.probability.to_numpy())
    assert auc >= 0.53
    assert spark.read.parquet(f"{tmp_path}/report").first().auc == pytest.approx(
        auc, abs=1e-4
    )


def test_headline_classifier_meets_held_out_accuracy_threshold(
    spark, data_dir, tmp_path
):
    predictions_pdf = classifiers.train_sentiment_classifier(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    accuracy = np.mean(test_pdf.predicted == test_pdf.sentiment)
    assert accuracy >= 0.87
    assert predictions_pdf.confidence.between(1 / 3, 1).all()
    assert spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )
