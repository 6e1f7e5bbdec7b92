"""Tests that splits, shuffles and shards are complete, balanced and deterministic."""

import math
from collections import Counter

import numpy as np
import pytest

from crestcast.operators import splits
from crestcast.queries import samples, steps
from crestcast.queries.catalog import discover_queries
from crestcast.sources.tables import create_small_df
from tests.brute_force import to_sorted_pandas
from tests.support import assert_same_rows, day, to_sorted_rows


def keys(spark, num_tickers, num_days):
    rows = [
        (f"T{ticker}", day(n))
        for ticker in range(num_tickers)
        for n in range(1, num_days + 1)
    ]
    return create_small_df(spark, rows, "ticker string, end_date date")


def test_random_split_is_balanced_across_tickers_and_months(spark):
    split_pdf = to_sorted_pandas(splits.random_split(keys(spark, 20, 360)))
    months = split_pdf.end_date.map(lambda date: date.month)
    for _, group in [
        (None, split_pdf),
        *split_pdf.groupby("ticker"),
        *split_pdf.groupby(months),
    ]:
        assert abs((group.split == "train").sum() - 0.8 * len(group)) < 2 * math.sqrt(
            len(group)
        )


@pytest.mark.parametrize(
    "divide", [splits.random_split, splits.random_shards, splits.even_shards]
)
def test_assignments_depend_on_seed_but_not_partitioning(spark, divide):
    keys_df = keys(spark, 5, 60)
    baseline = to_sorted_rows(divide(keys_df))
    assert to_sorted_rows(divide(keys_df.repartition(7))) == baseline
    assert to_sorted_rows(divide(keys_df, seed=1)) != baseline


@pytest.mark.parametrize(("tickers", "days"), [(1, 4), (3, 15), (11, 182)])
def test_even_shards_split_permutation_into_contiguous_ranges(spark, tickers, days):
    sharded_pdf = to_sorted_pandas(splits.even_shards(keys(spark, tickers, days)))
    num_rows = tickers * days
    chunks = np.array_split(np.arange(num_rows), 15)
    expected = {
        position: shard_no
        for shard_no, chunk in enumerate(chunks)
        for position in chunk
    }
    assert (
        dict(zip(sharded_pdf.shuffled_no, sharded_pdf.shard_no, strict=True))
        == expected
    )
    for sort_cols in (["ticker", "end_date"], ["end_date", "ticker"]):
        positions = sharded_pdf.sort_values(sort_cols).shuffled_no
        assert abs(np.corrcoef(positions, np.arange(num_rows))[0, 1]) < 4 / math.sqrt(
            num_rows
        )


def test_time_split_leaves_gap_of_one_window_length(spark):
    split_pdf = to_sorted_pandas(splits.time_split(keys(spark, 2, 100)))
    assert set(split_pdf.cutoff) == {day(80)}
    assert list(split_pdf.split[:100]) == ["train"] * 49 + ["gap"] * 31 + ["test"] * 20


@pytest.mark.parametrize(("days", "trained"), [(1, 1), (5, 4), (6, 5), (15, 12)])
def test_per_ticker_split_trains_on_earliest_80_percent(spark, days, trained):
    split_pdf = to_sorted_pandas(splits.per_ticker_split(keys(spark, 1, days)))
    assert list(split_pdf.split) == ["train"] * trained + ["test"] * (days - trained)


def test_split_leakage_counts_windows_containing_each_target(spark, odd_dir):
    split_rows = to_sorted_rows(samples.train_test_split(spark, odd_dir))

    def compute_leakage(ticker, end_date, split):
        covering_splits = [
            s
            for t, end, s in split_rows
            if t == ticker and 1 <= (end - end_date).days <= 31
        ]
        train_count = covering_splits.count("train")
        return (
            ticker,
            end_date,
            split,
            len(covering_splits),
            train_count,
            split == "test" and train_count > 0,
        )

    assert_same_rows(
        samples.split_leakage(spark, odd_dir),
        [compute_leakage(*row) for row in split_rows],
    )
    counts = Counter(split for *_, split in split_rows)
    assert_same_rows(steps.split_counts(spark, odd_dir), list(counts.items()))


@pytest.mark.parametrize(
    "name",
    ["train_test_split", "shuffle_into_shards", "seeded_shuffle", "assign_shards"],
)
def test_no_sample_is_dropped_or_duplicated(spark, odd_dir, features, name):
    key_cols = ["ticker", "end_date"]
    assert_same_rows(
        discover_queries()[name](spark, odd_dir).select(*key_cols),
        features.select(*key_cols),
    )


def test_seeded_shuffle_is_deterministic_and_uncorrelated_with_sort_order(
    spark, odd_dir
):
    first, second = (steps.seeded_shuffle(spark, odd_dir).collect() for _ in range(2))
    assert first == second == sorted(first, key=lambda row: row.shuffle_key)
    positions = np.argsort([f"{row.ticker} {row.end_date}" for row in first])
    assert abs(np.corrcoef(positions, np.arange(len(first)))[0, 1]) < 0.2
    assert np.mean(np.abs(np.diff(positions)) == 1) < 0.05
