"""Tests for reports on small synthetic inputs with hand-computed expected results."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crestcast.models import averaging, evaluation, inference
from crestcast.models.network import Network
from crestcast.operators import audits, features, news_flow, prices, reactions
from crestcast.plans.serving import run_settlement_job
from crestcast.settings import SampleSpec
from crestcast.sources.tables import NEWS_SCHEMA, PRICE_SCHEMA, SCHEMAS, create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    daily_table,
    day,
    headline_table,
    price_row,
)


def test_backtest_compares_top_ticker_with_universe_mean(spark):
    # Top ticker's ratio vs. the universe mean: 1.2 vs. 1.1 on day 1, 0.8 vs. 0.9 on day 2.
    # Day 3 is excluded because it has only one ticker.
    rows = [
        (1, "A", 2, 1.2),
        (1, "B", 1, 1.0),
        (2, "A", 1, 1.0),
        (2, "B", 2, 0.8),
        (3, "A", 9, 9),
    ]
    schema = "end_date date, ticker string, predicted_ratio double, actual_ratio double"
    ratios_df = create_small_df(
        spark, [(day(day_no), *rest) for day_no, *rest in rows], schema
    )
    assert_same_rows(
        evaluation.backtest(ratios_df, count=1), [("2024-01", 2, 1, 1.0, 1.0)]
    )


def test_drift_matches_population_stability_index(spark):
    splits = {
        "train": [-0.25, -0.25, 0.25, 0.25],
        "test": [-0.25, 0.25, 0.25, 0.25],
        "gap": [9.0],
    }
    rows = [
        (split, [value, 0.0]) for split, values in splits.items() for value in values
    ]
    expected_psi = (0.25 - 0.5) * math.log(0.25 / 0.5) + (0.75 - 0.5) * math.log(
        0.75 / 0.5
    )
    actual_df = features.compute_drift(
        create_small_df(spark, rows, "split string, scaled array<double>")
    )
    assert_same_rows(actual_df, [(1, 0.125, expected_psi), (2, 0.0, 0.0)])


def test_burst_requires_high_absolute_and_relative_volume(spark):
    # Day 1 is inside the 30-day lookback window for day 31, but not for day 32.
    counts = {1: 111, 31: 11, 32: 11, 100: 10}
    rows = [
        ("A", at(day_no), -1, 0.5)
        for day_no, count in counts.items()
        for _ in range(count)
    ]
    expected = [("A", day(1), 111, 0, -111), ("A", day(32), 11, 11, -11)]
    assert_same_rows(news_flow.detect_bursts(headline_table(spark, rows)), expected)


def test_hit_rate_uses_trading_days_around_each_headline(spark):
    daily_df = daily_table(spark, A={2: 10.0, 3: 0.0, 5: 12.0, 6: 12.0})
    # Cases: no prior price; hit; hit across a gap; miss; neutral; unchanged price; no later price.
    signals = [(1, 1), (2, 1), (4, 1), (4, -1), (4, 0), (5, 1), (6, 1)]
    news_df = headline_table(
        spark, [("A", at(day_no), label, 0.5) for day_no, label in signals]
    )
    hit_rates_df = reactions.compute_hit_rates(
        news_df.withColumn("publisher", F.lit(None).cast("string")), daily_df
    )
    assert_same_rows(hit_rates_df, [("", 4, 2, 0.5)])


def test_correlates_sentiment_with_returns_at_each_lag(spark):
    daily_df = daily_table(spark, A={1: 100.0, 2: 110.0, 3: 99.0, 4: 99.0, 5: 108.9})
    labels = {2: 1, 3: -1, 4: 0}
    news_df = headline_table(
        spark, [("A", at(day_no), label, 0.5) for day_no, label in labels.items()]
    )
    # Sentiments 1, -1, 0 pair with returns 0.1, -0.1, 0 at lag 0 and -0.1, 0, 0.1 at lag 1.
    expected = [("A", 0, 3, 1), ("A", 1, 3, -0.5)]
    assert_same_rows(reactions.compute_lagged_correlations(news_df, daily_df), expected)


def test_divergence_is_distance_from_mean_of_valid_states(spark):
    states = [
        (0, [0, 0]),
        (0, [0, 0]),
        (1, [3, 4]),
        (70, [6, 8]),
        (2, [1, math.nan]),
        (3, [1]),
    ]
    states_df = create_small_df(
        spark, [(1, 1, *state) for state in states], SCHEMAS["shard_states"]
    )
    expected = [(1, 1, 0, 5, 4), (1, 1, 1, 0, 0), (1, 1, 70, 5, 4)]
    assert_same_rows(averaging.compute_divergence(states_df, size=2), expected)


def test_feed_audit_counts_each_data_quality_issue(spark):
    rows = [
        ("1", "text", "u", None, "2024-01-02", "A"),
        ("2", "text", "u", "", "2024-01-02", "A"),
        ("3", None, "u", "", "2024-01-05", "A"),
        ("4", "text", "u", "", "soon", "a"),
        ("5", "text", "u", "", "2024-01-03", None),
    ]
    news_df = create_small_df(
        spark, [("wire", *row) for row in rows], f"feed string, {NEWS_SCHEMA}"
    )
    actual_df = audits.audit_news_feeds(
        news_df, create_small_df(spark, [("A",), ("A",)], "ticker string")
    )
    time_range = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)
    assert_same_rows(actual_df, [("wire", "", 5, 1, 1, 2, 1, *time_range)])


def test_price_audit_counts_each_data_quality_issue(spark):
    rows = [
        price_row("A", *row) for row in ((2, 1.0), (2, math.nan), (2, -1.0), (9, None))
    ]
    high_below_low_row = ("p/A.csv", "2024-02-30", None, 5.0, 6.0, None, None, None)
    parsed_df = prices.parse_prices(
        create_small_df(spark, [*rows, high_below_low_row], PRICE_SCHEMA)
    )
    expected = [("p/A.csv", "A", 5, 1, day(2), day(9), 2, 2, 2)]
    assert_same_rows(audits.audit_price_files(parsed_df), expected)


def test_settlement_uses_next_positive_high(spark, tmp_path):
    rows = [(ticker, day(1), 10.0) for ticker in "ABC"]
    forecasts_df = create_small_df(
        spark, rows, "ticker string, end_date date, predicted double"
    )
    highs_with_gap = {1: 5.0, 2: None, 3: 0.0, 4: -1.0, 90: 13.0, 91: 7.0}
    daily_df = daily_table(spark, A=highs_with_gap, B={2: 9.0}, C={1: 9.0}, D={2: 9.0})
    outcomes = [(day(90), 13, 3), (day(2), 9, 1), (None, None, None)]
    for _ in range(2):
        settled_df = run_settlement_job(forecasts_df, daily_df, str(tmp_path))
        assert_same_rows(
            settled_df,
            [row + outcome for row, outcome in zip(rows, outcomes, strict=True)],
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [(3, 2, 5, 2, 5**0.5, 1 - 5 / 4)]
    )


def test_forecast_horizon_is_autoregressive_and_zero_fills_weekends(spark):
    spec = SampleSpec(length=3, news_items=1)
    network = Network.random(inputs=6)
    highs_by_day = {1: 10.0, 2: 11.0, 3: 12.0, 4: 13.0}
    news_df = headline_table(spark, [("A", at(4), 1, 0.75), ("A", at(5), -1, 0.9)])
    expected = []
    for end_day, news_features in ((3, [0, 0]), (4, [1, 0.75])):
        highs = [highs_by_day[day_no] for day_no in range(end_day - 2, end_day + 1)]
        for day_no in range(end_day + 1, end_day + 8):
            next_high = 0.0
            if day(day_no).weekday() < 5:
                inputs = np.array([[*highs, *news_features, np.var(highs, ddof=1)]])
                next_high = brute_force.forward(network.weights, inputs).item()
                date_fields = day(end_day), day_no - end_day, day(day_no)
                expected.append(
                    ("A", *date_fields, next_high, highs_by_day.get(day_no))
                )
            highs = [*highs[1:], next_high]
    daily_df = daily_table(spark, A=highs_by_day)
    assert_same_rows(
        inference.forecast_horizon(daily_df, news_df, network, spec=spec), expected
    )
    with pytest.raises(ValueError, match="very next day"):
        inference.forecast_horizon(
            daily_df, news_df, network, spec=SampleSpec(horizon=7)
        )
