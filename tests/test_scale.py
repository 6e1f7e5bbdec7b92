"""Tests that query plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from crestcast.models import averaging
from crestcast.operators import headlines, joins, reactions, samples
from crestcast.plans import maintenance
from crestcast.queries import forecasts
from crestcast.settings import DEFAULT_SPEC
from crestcast.sources.parquet import write_table
from crestcast.sources.tables import SCHEMAS, create_small_df
from crestcast.sources.workspace import checkpoint
from crestcast.streaming.prices import recompute_affected_windows
from tests.support import (
    assert_same_rows,
    at,
    daily_table,
    day,
    get_final_plan,
    price_row,
    count_output_rows,
)

ROWS = 60_000


@pytest.fixture
def skewed(spark, settings):
    """Scored headlines, half on one ticker and timestamp, with auto-broadcast off to force shuffles."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ticker = F.when(F.col("id") % 2 == 0, "HOT").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    return spark.range(ROWS, numPartitions=32).select(
        ticker.alias("ticker"),
        F.lit(at(3)).alias("published_at"),
        F.lit(1).alias("sentiment_label"),
        F.sin("id").alias("sentiment_score"),
    )


def test_windows_are_built_after_last_shuffle(odd):
    plan = get_final_plan(odd.samples())
    assert plan.index("collect_list(high") < plan.index("Exchange")
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_sample_scans_prune_unused_columns(odd):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_final_plan(odd.samples()))
    columns = {re.sub(r"#\d+", "", scan) for scan in scans}
    assert columns == {
        "file_path,trade_date,high_price",
        "headline,published,ticker",
        "ticker",
    }


def test_stored_windows_are_shuffled_once_without_python_udfs(odd, tmp_path):
    windows_df = write_table(odd.windows(), f"{tmp_path}/windows")
    scored_df = write_table(odd.headlines(), f"{tmp_path}/headlines")
    plan = get_final_plan(samples.attach_news(windows_df, scored_df))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_daily_item_limit_is_applied_before_shuffle(skewed):
    plan = get_final_plan(headlines.collect_daily_items(skewed, 10))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)


def assert_no_skew(df, expected_count):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < expected_count / 4


def test_as_of_join_spreads_hot_key_across_partitions(spark, skewed):
    daily_df = daily_table(spark, HOT={2: 1.0, 4: 2.0})
    joined_df = checkpoint(reactions.with_next_session(skewed, daily_df))
    assert_no_skew(joined_df, ROWS)
    assert_same_rows(
        joined_df.groupBy("session_high").count(), [(2, ROWS // 2), (None, ROWS // 2)]
    )


@pytest.mark.parametrize(
    ("how", "total"), [("left", ROWS), ("inner", ROWS - ROWS // 1000)]
)
def test_salted_join_matches_unsalted_join(skewed, how, total):
    counts_df = skewed.where("ticker <> '1'").groupBy("ticker").count()
    joined_df = checkpoint(joins.salted_join(skewed, counts_df, ["ticker"], how))
    assert_no_skew(joined_df, total)
    assert joined_df.exceptAll(skewed.join(counts_df, "ticker", how)).isEmpty()


def test_large_watchlist_is_salted_instead_of_broadcast(spark, skewed):
    watchlist_df = create_small_df(
        spark, zip(["HOT", "HOT", "1", "absent"]), "ticker string"
    )
    broadcast_df = joins.make_ticker_filter(watchlist_df)(skewed)
    salted_df = joins.make_ticker_filter(watchlist_df, max_broadcast_bytes=10)(skewed)
    assert re.findall(r"(\w+Join) .*LeftSemi", get_final_plan(broadcast_df)) == [
        "BroadcastHashJoin"
    ]
    assert re.findall(r"(\w+Join) .*LeftSemi", get_final_plan(salted_df)) == [
        "SortMergeJoin"
    ]
    assert broadcast_df.count() == ROWS // 2 + ROWS // 1000
    assert_no_skew(salted_df, broadcast_df.count())


def test_salted_join_spreads_many_hot_keys_over_more_than_64_partitions(
    spark, settings, skewed
):
    settings({"spark.sql.shuffle.partitions": "100"})
    join_key = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 401).alias("key")
    )
    left_df = spark.range(9_000_000, numPartitions=100).select(join_key)
    keys_df = spark.range(-1, 401)
    joined_df = joins.salted_join(left_df, keys_df.toDF("key"), ["key"], "left_semi")
    counts_pdf = (
        joined_df.groupBy("key", F.spark_partition_id().alias("task"))
        .count()
        .toPandas()
    )
    assert counts_pdf["count"].sum() == 9_000_000
    assert counts_pdf.groupby("key").size().min() > 5
    assert counts_pdf.groupby("task")["count"].sum().max() < 3 * 90_000


def test_top_picks_filter_by_watchlist_before_windowing_and_forecasting(spark, odd_dir):
    picks_df = forecasts.daily_top_picks(spark, odd_dir)
    plan = picks_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") >= 2
    assert (
        plan.index("collect_list(high")
        < plan.index("max(CASE")
        < plan.index("Join LeftSemi")
    )


def test_average_states_shuffles_unexploded_states_once(odd):
    plan = get_final_plan(averaging.average_states(odd.table("shard_states")))
    assert plan[plan.index("Generate posexplode") :].count("Exchange") == 1


def test_single_ticker_scan_stays_bounded_as_table_grows(spark, tmp_path):
    update_df = create_small_df(
        spark, [(1, at(9), *price_row("T7", 5, 2.0))], SCHEMAS["price_updates"]
    )

    def count_scanned_rows(num_tickers):
        daily_df = spark.range(num_tickers * 1000).selectExpr(
            "concat('T', id div 1000) AS ticker",
            "date'2022-01-01' + int(id % 1000) AS price_date",
            "1d AS high",
        )
        store = maintenance.create_price_store(daily_df, f"{tmp_path}/{num_tickers}")
        highs_df = maintenance.read_stored_highs(
            store, maintenance.merge_prices(store, update_df)
        )
        filters = re.findall(
            r"PartitionFilters: \[[^]]*?(_bucket|\])", get_final_plan(highs_df)
        )
        assert set(filters) == {"_bucket"}
        assert sum(row.high for row in highs_df.collect()) == 1001
        return count_output_rows(highs_df, "Scan parquet")

    # A Parquet page holds up to 20,000 rows, and the ticker's rows may span two pages.
    assert max(count_scanned_rows(100), count_scanned_rows(1000)) <= 40_002


def test_single_day_update_recomputes_only_affected_windows(spark):
    daily_df = daily_table(spark, A=dict.fromkeys(range(2000), 1.0))
    first_day_df, changed_df = (
        daily_table(spark, A={day_no: None}).drop("high") for day_no in (0, 1000)
    )
    recomputed_df = recompute_affected_windows(
        daily_df, first_day_df, changed_df, DEFAULT_SPEC
    )
    assert sorted(row.end_date for row in recomputed_df.collect()) == [
        *map(day, range(999, 1031))
    ]
    assert count_output_rows(recomputed_df, "Generate") < 100
