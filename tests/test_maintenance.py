"""Tests that incremental jobs match a full rebuild, skip unaffected data and are idempotent."""

import pytest
from pyspark.sql import functions as F

from crestcast.classifiers.pretrained import batch_classifier
from crestcast.operators.headlines import score_headlines
from crestcast.operators.samples import SAMPLE_KEY, build_samples
from crestcast.plans import maintenance
from crestcast.sources.tables import NEWS_SCHEMA, SCHEMAS, create_small_df
from crestcast.sources.versioned import VersionedTable
from crestcast.sources.workspace import checkpoint
from tests.support import assert_same_rows, at, daily_table, day, price_row


def test_stale_update_does_not_overwrite_newer_price(spark, tmp_path):
    store = maintenance.create_price_store(
        daily_table(spark, A={1: 9.0, 2: 9.0}), str(tmp_path)
    )
    newer = (5, at(20), *price_row("A", 1, 3.0))
    older = (7, at(19), *price_row("A", 1, 4.0))
    tied = [
        (update_no, at(20), *price_row("A", 3, float(update_no)))
        for update_no in (1, 2)
    ]
    for batch in ([newer, tied[1]], [older, tied[0], newer]):
        maintenance.merge_prices(
            store, create_small_df(spark, batch, SCHEMAS["price_updates"])
        )
    expected = [("A", day(1), 3, 5), ("A", day(2), 9, None), ("A", day(3), 2, 2)]
    assert_same_rows(store.read().drop("received_at"), expected)


@pytest.mark.parametrize("stopped_after_prices", [False, True])
def test_incremental_refresh_matches_full_rebuild(
    spark, odd, tmp_path, stopped_after_prices
):
    headlines_df = checkpoint(odd.headlines())
    updates_df = odd.table("price_updates")
    price_store = maintenance.create_price_store(odd.daily(), f"{tmp_path}/prices")
    headline_store = maintenance.create_headline_store(headlines_df, f"{tmp_path}/news")
    sample_store = VersionedTable(spark, f"{tmp_path}/samples", SAMPLE_KEY)

    def with_sentinel(df):
        """Set a sentinel target on BBB, which has no updates, to detect needless recomputation."""
        target = F.when(F.col("ticker") == "BBB", -7.0).otherwise(
            F.col("target_price_7d")
        )
        return df.withColumn("target_price_7d", target)

    sample_store.replace(with_sentinel(build_samples(odd.daily(), headlines_df)))
    if stopped_after_prices:
        maintenance.merge_prices(price_store, updates_df)
    changes_df = maintenance.refresh_samples(
        sample_store, price_store, headline_store, updates_df
    )
    assert {row.change_kind for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    rebuilt_df = build_samples(maintenance.read_stored_highs(price_store), headlines_df)
    assert_same_rows(sample_store.read(), with_sentinel(rebuilt_df))
    assert maintenance.refresh_samples(
        sample_store, price_store, headline_store, updates_df
    ).isEmpty()


def test_merge_classifies_only_new_headlines_exactly_once(spark, odd, tmp_path):
    classified_count = spark.sparkContext.accumulator(0)

    def fake_model(texts):
        classified_count.add(len(texts))
        return ["bullish"] * len(texts), [1.0] * len(texts)

    def create_news_df(*stories):
        rows = [
            (None, headline, None, None, timestamp, "AAA")
            for headline, timestamp in stories
        ]
        return create_small_df(spark, rows, NEWS_SCHEMA)

    existing_df = create_news_df(
        ("old", "2024-01-01 12:00:00"), ("old", "2024-01-01 12:00:00"), (None, "bad")
    )
    incoming_df = create_news_df(
        ("old", "2024-01-01 07:00:00-05:00"), (None, None), ("new", ""), ("new", "?")
    )
    scored_df = score_headlines(existing_df, odd.watchlist(), odd.classifier())
    store = maintenance.create_headline_store(scored_df, str(tmp_path))
    classifier = batch_classifier(lambda: fake_model)
    for _ in range(2):
        maintenance.merge_deliveries(store, incoming_df, odd.watchlist(), classifier)
    expected = [
        ("old", "stored"),
        ("old", "stored"),
        (None, "stored"),
        ("new", "delivered"),
    ]
    assert_same_rows(store.read().select("headline", "origin"), expected)
    assert classified_count.value == 1
