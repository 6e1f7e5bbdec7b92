"""Test that aggregation and model-fitting jobs handle empty inputs."""

import pytest

from crestcast.queries.catalog import discover_queries
from crestcast.queries.dataset import Dataset
from tests.support import assert_same_rows

QUERIES = discover_queries()
NULL_METRICS = (None,) * 4
EXPECTED = {
    "forecast_end_to_end": [(0, 0, 0, 0, 0, *NULL_METRICS)],
    "regression_metrics": [("initial", 0, *NULL_METRICS), ("served", 0, *NULL_METRICS)],
    "news_value_test": [
        ("with_news", 0, 0, *NULL_METRICS),
        ("prices_only", 0, 0, *NULL_METRICS),
    ],
    "tune_regressor": [
        (1, 25, 0.001, 0, 0, None, None, True),
        (2, 25, 0.01, 0, 0, None, None, False),
        (3, 50, 0.001, 0, 0, None, None, False),
        (4, 50, 0.01, 0, 0, None, None, False),
    ],
    "samples_from_csv": [],
    "shuffle_into_shards": [],
    "fit_shards": [],
    "monitored_training": [],
    "window_headlines": [],
    "seven_day_outlook": [],
    "forecast_from_deliveries": [],
    "settle_forecasts": [],
    "walk_forward_validation": [],
    "feature_ablation": [],
    "ridge_baseline": [],
    "direction_classifier": [],
    "window_shape_clusters": [],
    "similar_windows": [],
    "train_sentiment_classifier": [],
    "stream_scored_headlines": [],
    "stream_price_upserts": [],
    "stream_online_training": [],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_empty_input(spark, empty_dir, name):
    assert_same_rows(QUERIES[name](spark, empty_dir), EXPECTED[name])


def test_training_without_samples_returns_initial_weights(spark, empty_dir):
    initial_weights = Dataset(spark, empty_dir).network("initial").weights.tolist()
    assert_same_rows(
        QUERIES["train_regressor"](spark, empty_dir),
        list(enumerate(initial_weights, 1)),
    )
