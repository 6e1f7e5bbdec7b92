"""Tests that each window lists all of its headlines, regardless of daily volume."""

import pytest
from pyspark.sql import functions as F

from crestcast.operators.window_news import number_window_headlines
from crestcast.queries import samples, steps
from crestcast.sources.tables import create_small_df
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, at, day, price_row

# Sentiment labels for 25 synthetic headlines on day 31, in publication order, and one on day 32.
BUSY_DAY_LABELS = [1, -1, 0, 0, 1] * 5
LATER_LABELS = [-1]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Input directory for a single ticker whose windows end on days 31 to 37."""
    text_by_label = {1: "rise", 0: "hold", -1: "fall"}
    news_rows = [
        (
            None,
            text_by_label[label],
            None,
            None,
            f"{day(day_no)} 10:{minute:02d}:00",
            "A",
        )
        for day_no, labels in ((31, BUSY_DAY_LABELS), (32, LATER_LABELS))
        for minute, label in enumerate(labels)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        analyst_headlines=news_rows[::-1],
        daily_prices=[price_row("A", day_no, 1.0) for day_no in range(1, 39)],
        watchlist=[("A",)],
    )


def days_of(number):
    return {31: [BUSY_DAY_LABELS], 37: [LATER_LABELS]}.get(
        number, [BUSY_DAY_LABELS, LATER_LABELS]
    )


@pytest.mark.parametrize(
    ("query", "labels_of"),
    [
        (
            steps.collapse_duplicates,
            lambda number: {31: BUSY_DAY_LABELS, 32: LATER_LABELS}.get(number, []),
        ),
        (steps.trailing_news, days_of),
        (steps.flatten_news, lambda number: sum(days_of(number), [])),
    ],
)
def test_all_25_headlines_of_a_day_are_listed(spark, folder, query, labels_of):
    expected = [(day(day_no), labels_of(day_no)) for day_no in range(31, 38)]
    assert_same_rows(query(spark, folder).select("end_date", "labels"), expected)


def test_each_window_numbers_all_headlines_and_flags_first_ten_as_kept(spark, folder):
    expected = [
        (day(day_no), item_no, label, item_no <= 10)
        for day_no in range(31, 38)
        for item_no, label in enumerate(sum(days_of(day_no), []), 1)
    ]
    actual_df = samples.window_headlines(spark, folder)
    assert_same_rows(
        actual_df.select("end_date", "item_no", "sentiment_label", "kept"), expected
    )


def test_duplicate_headlines_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    headline_row = {
        "ticker": "A",
        "published_at": at(1),
        "headline": "x",
        "sentiment_label": 0,
    }
    headline_row["sentiment_score"] = 0.5
    columns = [F.lit(value).alias(name) for name, value in headline_row.items()]
    window_df = create_small_df(spark, [("A", day(1))], "ticker string, end_date date")
    numbered_df = number_window_headlines(
        window_df, spark.range(40_000).select(*columns)
    )
    numbered_pdf = numbered_df.select(
        "item_no", F.spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(numbered_pdf.item_no) == list(range(1, 40_001))
    assert numbered_pdf.task.nunique() > 1
