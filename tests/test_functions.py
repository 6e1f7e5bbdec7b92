"""Tests for column expressions, with and without ANSI mode."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crestcast.functions import arrays, dates, metrics, parsing, sentiment
from crestcast.settings import SampleSpec, TrainingSchedule
from crestcast.sources.tables import create_small_df
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, settings, request):
    settings({"spark.sql.ansi.enabled": request.param})

    def check_cases(function, cases, data_type="string"):
        df = create_small_df(
            spark, enumerate(value for value, _ in cases), f"n int, value {data_type}"
        )
        actual = to_sorted_rows(df.select("n", function(F.col("value"))))
        assert [result for _, result in actual] == [expected for _, expected in cases]

    return check_cases


def test_ticker_is_file_name_before_first_dot(check):
    check(
        parsing.ticker_of,
        [("p/v1.2/BRK.B.csv", "BRK"), ("abc", "abc"), ("a.b/c d.csv", "c d")],
    )


def test_strict_date_rejects_invalid_and_malformed_dates(check):
    invalid = [
        "2023-02-29",
        "2023-1-05",
        "2023-01",
        " 2023-01-05",
        "2023-01-05\n",
        "0000-01-01",
        None,
    ]
    check(
        parsing.strict_date,
        [("2024-02-29", dt.date(2024, 2, 29)), *((text, None) for text in invalid)],
    )


def test_strict_timestamp_defaults_to_midnight_and_utc(check):
    valid_cases = [
        ("2020-06-05 21:30:54-04:00", dt.datetime(2020, 6, 6, 1, 30, 54)),
        ("2020-06-05 01:45:00+05:30", dt.datetime(2020, 6, 4, 20, 15)),
        ("2020-06-05T09:30:00Z", dt.datetime(2020, 6, 5, 9, 30)),
        ("2023-09-24 02:30:00", dt.datetime(2023, 9, 24, 2, 30)),
        ("2020-06-05", dt.datetime(2020, 6, 5)),
    ]
    invalid_suffixes = [
        "Z",
        " 24:00:00",
        " 23:59:60",
        " 10:00",
        " 10:00:00.5",
        " 10:00:00+01:60",
        " 1:00:00",
    ]
    check(
        parsing.strict_timestamp,
        [*valid_cases, *((f"2020-06-05{suffix}", None) for suffix in invalid_suffixes)],
    )


def test_numeric_parsers_accept_signs_and_reject_invalid_input(check):
    invalid = [
        "null",
        "NaN",
        "Infinity",
        "1,204",
        " 1",
        "1d",
        "0x10",
        "1e400",
        ".",
        "",
        None,
    ]
    null_cases = [(text, None) for text in invalid]
    check(
        parsing.strict_decimal, [("-1.5e2", -150), ("+.5", 0.5), ("7", 7), *null_cases]
    )
    check(
        parsing.strict_integer,
        [("+3000000000", 3e9), ("12.5", None), ("9" * 19, None), *null_cases],
    )


def test_next_closing_day_rolls_over_at_4pm_new_york_across_dst(check):
    def parse_closing_day(text):
        return dates.next_closing_day(
            parsing.strict_timestamp(text), "America/New_York", 16
        )

    cases = [
        ("2024-01-10 20:59:59", dt.date(2024, 1, 10)),
        ("2024-01-10 21:00:00", dt.date(2024, 1, 11)),
        ("2024-03-10 19:59:59", dt.date(2024, 3, 10)),
        ("2024-03-10 20:00:00", dt.date(2024, 3, 11)),
        ("1969-12-31 01:00:00", dt.date(1969, 12, 31)),
    ]
    check(parse_closing_day, cases)


def test_polarity_requires_exact_label_match(check):
    check(
        sentiment.polarity, [("bearish", -1), ("bullish", 1), ("Bullish", 0), (None, 0)]
    )


def test_pad_or_truncate_handles_short_long_and_null_arrays(check):
    cases = [
        ([1], [1, 0, 0]),
        ([1, 2, 3, 4], [1, 2, 3]),
        ([], [0, 0, 0]),
        (None, [0, 0, 0]),
    ]
    check(lambda values: arrays.pad_or_truncate(values, 3), cases, "array<int>")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (6, 3)], (14 / 3, 2.0, (14 / 3) ** 0.5, 0.0)),
        ([(1, 11), (3, 13)], (100.0, 10.0, 10.0, -99.0)),
        ([(0.1, 1.1), (0.1, -0.9), (0.1, 1.1)], (1.0, 1.0, 1.0, None)),
        ([], (None, None, None, None)),
    ],
    ids=[
        "no better than the mean",
        "correlated but biased",
        "constant labels",
        "no rows",
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = create_small_df(spark, pairs, "actual double, predicted double")
    assert_same_rows(df.agg(*metrics.error_metrics()), [expected])


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="horizon must be at least 1"):
        SampleSpec(horizon=0)
    with pytest.raises(ValueError, match="shards must be at least 1"):
        TrainingSchedule(shards=0)
