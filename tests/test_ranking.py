"""Tests for row numbering, exact medians and approximate aggregates against exact local results."""

import random
import statistics

import numpy as np
import pytest

from crestcast.operators import ranking
from crestcast.queries import forecasts, news, samples
from crestcast.sources.tables import create_small_df
from tests.brute_force import to_sorted_pandas, to_matrix
from tests.support import assert_same_rows, connect_duckdb, to_sorted_rows


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        f"{prefix}{n}" for prefix in ("a", "B", "é", "\uffee", "📈") for n in range(200)
    ]
    random.Random(3).shuffle(names)
    df = create_small_df(spark, zip(names), "name string")
    numbered_df, count = ranking.number_rows(df, ["name"], "number")
    assert count == len(names)
    assert_same_rows(
        numbered_df, [(name, row_no) for row_no, name in enumerate(sorted(names))]
    )


def test_medians_are_exact_across_distributions(spark):
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "far apart": [1e-300, 1e300],
        "all equal": [1.0] * 1000,
        "neighbouring doubles": [1 + n * 2.0**-52 for n in range(1001)],
        "ties at the middle": [0.5] * 10 + [0.75] * 3 + [2.0] * 13,
        "usual": [rng.lognormvariate(0, 0.02) for _ in range(2000)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_df(spark, rows, "name string, value double")
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_same_rows(
        ranking.compute_exact_medians(df, ["name"], "value"), expected, tolerance=0
    )


def assert_is_percentile(estimate, values, pct, count):
    assert count == len(values)
    assert np.sum(values < estimate - 1e-9) <= (pct / 100 + 0.001) * count + 1
    assert np.sum(values <= estimate + 1e-9) >= (pct / 100 - 0.001) * count - 1


@pytest.mark.parametrize(
    "folder", ["odd_dir", pytest.param("data_dir", marks=pytest.mark.slow)]
)
def test_feature_percentiles_are_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    matrix = to_matrix(to_sorted_pandas(samples.assemble_features(spark, folder)))
    estimates = to_sorted_rows(samples.approx_feature_quantiles(spark, folder))
    assert len(estimates) == 52 * 5
    for feature_no, pct, count, estimate in estimates:
        assert_is_percentile(estimate, matrix[:, feature_no - 1], pct, count)


def test_error_bands_are_within_rank_tolerance(spark, odd_dir):
    predictions_pdf = to_sorted_pandas(forecasts.predict_highs(spark, odd_dir))
    errors = (
        (predictions_pdf.predicted - predictions_pdf.actual) / predictions_pdf.actual
    ).abs()
    bands = to_sorted_rows(forecasts.approx_error_bands(spark, odd_dir))
    assert len(bands) == 3 * predictions_pdf.ticker.nunique()
    for ticker, pct, count, band in bands:
        assert_is_percentile(band, errors[predictions_pdf.ticker == ticker], pct, count)


@pytest.mark.parametrize(
    "folder", ["odd_dir", pytest.param("data_dir", marks=pytest.mark.slow)]
)
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = connect_duckdb(folder).sql(f"""
        SELECT coalesce(feed, 'all'), coalesce(news_month, 'all'),
            count(*), count(DISTINCT headline), count(DISTINCT ticker)
        FROM (SELECT *, strftime(published_at, '%Y-%m') AS news_month FROM ({news.TIMED_NEWS_SQL}))
        WHERE news_month IS NOT NULL GROUP BY CUBE (feed, news_month)""")
    estimates = to_sorted_rows(news.approx_news_reach(spark, folder))
    for approx_row, exact_row in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)
