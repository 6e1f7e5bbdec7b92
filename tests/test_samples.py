"""Tests for windows, samples and features against hand-computed examples."""

import pytest

from crestcast.operators import audits, news_flow, prices, samples, windows
from crestcast.operators.features import assemble_feature_vectors
from crestcast.settings import SampleSpec
from tests.support import assert_same_rows, at, daily_table, day, headline_table

SPEC = SampleSpec(length=3, horizon=1, news_windows=2, news_items=3)


@pytest.fixture
def daily(spark):
    """Daily highs for the trading days from one Wednesday to the next."""
    return daily_table(spark, A={3: 10, 4: 11, 5: 12, 8: 13, 9: 14, 10: 15})


@pytest.fixture
def headlines(spark):
    """Scored headlines: three on Monday, one each on Friday, Sunday and Wednesday, and one undated."""
    monday = [(at(8, 11), -1, 0.5), (at(8, 9), 1, 0.7), (at(8, 10), 0, None)]
    others = [(at(5), 1, 0.9), (at(7), -1, 0.8), (at(10), 1, 0.4), (None, 1, 0.3)]
    return headline_table(spark, [("A", *item) for item in monday + others])


EXPECTED_SAMPLES = [
    ("A", day(5), day(7), [12, 0, 0], 13, 48, [-1], [0.8]),
    ("A", day(6), day(8), [0, 0, 13], 14, 169 / 3, [-1, 1, 0], [0.8, 0.7, 0]),
    ("A", day(7), day(9), [0, 13, 14], 15, 61, [1, 0, -1], [0.7, 0, 0.5]),
]


def test_build_samples_zero_fills_non_trading_days_and_keeps_oldest_news(
    daily, headlines
):
    assert_same_rows(samples.build_samples(daily, headlines, SPEC), EXPECTED_SAMPLES)


def test_attach_news_builds_samples_from_existing_windows(daily, headlines):
    windows_df = windows.build_labelled_windows(daily, SPEC)
    assert_same_rows(samples.attach_news(windows_df, headlines, SPEC), EXPECTED_SAMPLES)


def test_attach_news_matches_build_samples_for_longer_horizon(odd):
    spec = SampleSpec(length=10, horizon=7, news_windows=3, news_items=4)
    windows_df = windows.build_labelled_windows(odd.daily(), spec)
    expected = samples.build_samples(odd.daily(), odd.headlines(), spec).toArrow()
    assert_same_rows(samples.attach_news(windows_df, odd.headlines(), spec), expected)
    assert_same_rows(
        windows.window_keys(odd.daily(), spec), expected.select(["ticker", "end_date"])
    )


def test_latest_sample_ends_on_last_price_date(daily, headlines):
    expected = ("A", day(8), day(10), [13, 14, 15], None, 1, [1], [0.4])
    assert_same_rows(samples.build_latest_samples(daily, headlines, SPEC), [expected])


def test_recent_news_includes_friday_headline_and_keeps_latest_items(daily, headlines):
    recent_df = samples.with_recent_news(
        windows.window_keys(daily, SPEC), headlines, days=3, count=2
    )
    expected = [
        ("A", day(7), 2, [-1, 1], [0.8, 0.9]),
        ("A", day(8), 4, [-1, 0], [0.5, 0]),
        ("A", day(9), 4, [-1, 0], [0.5, 0]),
    ]
    assert_same_rows(recent_df, expected)


def test_audit_counts_headline_as_capped_when_series_ends_before_it_is_used(
    daily, headlines
):
    spec = SampleSpec(length=3, news_windows=3, news_items=3)
    usage_df = audits.audit_headline_usage(
        headlines, windows.window_keys(daily, spec), spec
    )
    assert_same_rows(usage_df, [("A", 7, 1, 2, 3, 1)])


def test_feature_vector_concatenates_highs_labels_confidences_and_variance(
    daily, headlines
):
    samples_df = samples.build_samples(daily, headlines, SPEC).filter(
        "target_price_7d = 13"
    )
    vector = [12, 0, 0, -1, 0, 0, 0.8, 0, 0, 48]
    assert_same_rows(
        assemble_feature_vectors(samples_df, SPEC), [("A", day(7), vector, 13)]
    )
    with pytest.raises(
        Exception, match="A ending 2024-01-07 would not have 52 features"
    ):
        assemble_feature_vectors(samples_df).collect()


def test_constant_highs_have_exactly_zero_variance(spark):
    constant_df = daily_table(spark, A=dict.fromkeys(range(1, 40), 10.29))
    for df in (
        windows.build_labelled_windows(constant_df),
        windows.build_trading_windows(constant_df),
    ):
        assert {row.variance for row in df.collect()} == {0.0}


def test_mistyped_year_extends_series_with_zero_filled_windows(spark):
    mistyped_df = daily_table(spark, A={-700_000: 5.0, 1: 6.0, 3: 7.0})
    windows_df = windows.build_labelled_windows(mistyped_df, SPEC).select(
        "start_date", "highs", "target"
    )
    assert_same_rows(windows_df, [(day(-2), [0, 0, 0], 6), (day(0), [0, 6, 0], 7)])


def test_gaps_include_series_boundaries_and_end_at_negative_high(spark):
    series = {1: None, 3: 0.0, 5: 7.0, 9: 8.0, 14: -1.0, 20: None}
    gaps_df = prices.gaps(
        daily_table(spark, A=series, B={1: None, 4: None}, C={1: None})
    )
    expected = [
        ("A", day(1), day(4), 4, None, 7),
        ("A", day(10), day(13), 4, 8, -1),
        ("A", day(15), day(20), 6, -1, None),
        ("B", day(1), day(4), 4, None, None),
    ]
    assert_same_rows(gaps_df, expected)


def test_stock_split_detection_ignores_bad_rows_and_dividends(odd):
    prices_df = odd.prices().filter("ticker IN ('SPLIT', 'REVERSE', 'GLITCH', 'PLAIN')")
    assert_same_rows(
        prices.detect_stock_splits(prices_df),
        [("SPLIT", day(15), 2), ("REVERSE", day(16), 0.1)],
    )


def test_decayed_weights_stay_accurate_over_decades(spark):
    news_days = range(-5000, 6000, 97)
    headlines_df = headline_table(spark, [("A", at(n), 1, 0.75) for n in news_days])
    calendar_df = prices.build_calendar(daily_table(spark, A={-4000: 1.0, 7000: 1.0}))

    def compute_weight(as_of_day):
        total = sum(
            0.75 * 0.5 ** ((as_of_day - n) / 5) for n in news_days if n <= as_of_day
        )
        return total if total >= 1e-12 else 0.0

    expected = [("A", day(n), compute_weight(n), 0.0) for n in range(-4000, 7001)]
    assert_same_rows(
        news_flow.compute_decayed_weights(calendar_df, headlines_df), expected
    )
