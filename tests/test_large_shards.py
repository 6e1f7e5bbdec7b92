"""Tests for training optimisations on large shards, using synthetic samples."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crestcast.models import training
from crestcast.models.network import TILE_ROWS, Network
from crestcast.models.shards import PackedTile, packed, read_tiles
from tests import brute_force
from tests.brute_force import to_sorted_pandas
from tests.test_training import approx_weights

INITIAL_NETWORK = Network.random(inputs=3, hidden=6)


def samples(spark, num_rows, shards=1):
    return spark.range(num_rows).selectExpr(
        "concat('T', id div 1000) AS ticker",
        "date'2024-01-01' + int(id % 1000) AS end_date",
        f"int(id % {shards}) AS shard_no",
        "array(id % 97 - 40d, id % 13 - 6d, id % 7 / 7d) AS features",
        "id % 97 / 2d AS label",
    )


def calendar_samples(spark, num_rows):
    """Build samples with 14 daily highs (zero on weekends and halts) and up to four headlines."""
    is_closed_sql = (
        "(unix_date(end_date) + day) % 7 < 2 OR pmod(hash(ticker, end_date), 50) = 0"
    )
    highs_sql = f"transform(sequence(0, 13), day -> if({is_closed_sql}, 0d, 1 + label + day / 9))"
    news_sql = "transform(sequence(1, 4), no -> if(no <= pmod(hash(end_date, ticker), 5), -0.5d, 0d))"
    return samples(spark, num_rows).withColumn(
        "features", F.expr(f"concat({highs_sql}, {news_sql})")
    )


def test_packing_omits_weekends_and_news_padding_without_losing_samples(spark):
    samples_df = calendar_samples(spark, 24 * TILE_ROWS)
    with packed(samples_df) as shards:
        packed_tiles = list(read_tiles(shards.blocks.toArrow().to_batches()))
    assert sum(len(tile.codes) for tile in packed_tiles) < 0.8 * 18 * samples_df.count()
    tiles = [tile.unpack() for tile in packed_tiles]
    actual = [
        row
        for tile in tiles
        for row in zip(tile.features.tolist(), tile.labels, strict=True)
    ]
    assert sorted(actual) == sorted(samples_df.select("features", "label").collect())


def test_each_trial_matches_brute_force_on_sparse_tiles(spark):
    samples_df = calendar_samples(spark, 5 * TILE_ROWS)
    initial_network = Network.random(inputs=18, hidden=6)
    cutoff = dt.date(2025, 1, 1)
    news_indices = range(14, 18)
    trials = [
        training.Trial(initial_network, ending_before=cutoff),
        training.Trial(initial_network, blanked=news_indices),
    ]
    with packed(samples_df) as shards:
        trained_trials, _ = training.train_round_with_fits(shards, trials, steps=3)
    masked_features = F.concat(
        F.slice("features", 1, 14), F.array_repeat(F.lit(0.0), 4)
    )
    trial_dfs = samples_df.where(F.col("end_date") < cutoff), samples_df.withColumn(
        "features", masked_features
    )
    for trial, trial_df in zip(trained_trials, trial_dfs, strict=True):
        expected = brute_force.train(
            initial_network.weights, to_sorted_pandas(trial_df), 1, 3, hidden=6
        )
        assert trial.network.weights == approx_weights(expected)


def test_packing_limits_arrow_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key, None)
    with packed(samples(spark, 200_000)) as shards:
        batch_sizes = [
            row.size
            for row in shards.blocks.mapInArrow(
                get_batch_sizes, "size bigint"
            ).collect()
        ]
    assert max(batch_sizes) < 2 << 20 < sum(batch_sizes)
    assert spark.conf.get(config_key, None) == original_value


def test_large_shard_runs_all_training_steps_in_one_job(spark):
    sc = spark.sparkContext
    with packed(samples(spark, 210_000)) as shards:
        sc.setLocalProperty("spark.jobGroup.id", "one round")
        try:
            _, [fit] = training.train_round_with_fits(
                shards, [training.Trial(INITIAL_NETWORK)], steps=10
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    assert (fit.samples, len(fit.mse)) == (210_000, 10)
    assert len(sc.statusTracker().getJobIdsForGroup("one round")) == 1


def test_oversized_shard_is_streamed_and_matches_brute_force(spark):
    samples_df = samples(spark, 3 * TILE_ROWS, shards=2)
    with packed(samples_df, block_bytes=1000) as shards:
        assert not shards.in_one_piece
        [trial], _ = training.train_round_with_fits(
            shards, [training.Trial(INITIAL_NETWORK)], steps=3
        )
    expected = brute_force.train(
        INITIAL_NETWORK.weights, to_sorted_pandas(samples_df), 1, 3, hidden=6
    )
    assert trial.network.weights == approx_weights(expected)


def test_tiles_preserve_values_across_arrow_batch_boundaries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    random_features = F.array(*(F.rand(seed) for seed in range(52)))
    samples_df = samples(spark, TILE_ROWS + 5).withColumn("features", random_features)
    with packed(samples_df) as shards:
        tiles = [
            tile.unpack() for tile in read_tiles(shards.blocks.toArrow().to_batches())
        ]
    assert [len(tile.labels) for tile in tiles] == [TILE_ROWS, 5]
    actual = [
        row
        for tile in tiles
        for row in zip(tile.features.tolist(), tile.labels, strict=True)
    ]
    assert sorted(actual) == sorted(samples_df.select("features", "label").collect())


def test_consecutive_shards_are_distributed_across_partitions(spark):
    with packed(samples(spark, 64_000, shards=16)) as shards:
        partition_ids_df = (
            shards.only(range(4, 8)).blocks.select(F.spark_partition_id()).distinct()
        )
        assert partition_ids_df.count() == shards.tasks == 4


@pytest.mark.parametrize("blanked", [range(0), range(2, 3)], ids=["whole", "blanked"])
def test_tiles_with_few_activation_changes_are_unpacked_once(
    spark, monkeypatch, blanked
):
    samples_df = samples(spark, 7 * TILE_ROWS)
    initial_network = Network.random(inputs=3, hidden=4)
    w1, b1, *_ = initial_network.layers()
    # The four hidden units are active for all, none, a few and most of the samples, respectively.
    w1[:], b1[:] = [[0, 0, 0], [0, 0, 0], [0, 1, 0.1], [0, 1, -0.1]], [
        50,
        -50,
        -5.1,
        5.1,
    ]
    with packed(samples_df) as shards:
        batches = shards.blocks.toArrow().to_batches()
    unpack_calls = []
    original_unpack = PackedTile.unpack
    monkeypatch.setattr(
        PackedTile,
        "unpack",
        lambda tile: unpack_calls.append(tile) or original_unpack(tile),
    )
    trial = training.Trial(initial_network, blanked=blanked, needs_mae=False)
    [fit] = training._fit_blocks(batches, [trial], 3)
    assert len(unpack_calls) == sum(map(len, batches))

    [baseline_fit] = training._fit_blocks(
        batches, [training.Trial(initial_network, blanked=blanked)], 3
    )
    assert fit.mse == pytest.approx(baseline_fit.mse, rel=1e-10)
    assert np.isfinite(baseline_fit.mae).all()
    if blanked:
        samples_df = samples_df.withColumn(
            "features", F.array_append(F.slice("features", 1, 2), 0.0)
        )
    assert fit.weights == approx_weights(
        brute_force.train(
            initial_network.weights, to_sorted_pandas(samples_df), 1, 3, hidden=4
        )
    )
