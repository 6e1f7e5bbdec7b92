"""Tests for auxiliary models and nearest-neighbour search against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crestcast.models import clustering, direction, evaluation, neighbours
from crestcast.operators.samples import with_recent_news
from crestcast.operators.windows import build_trading_windows
from crestcast.queries import experiments, forecasts, samples
from crestcast.queries.dataset import Dataset
from crestcast.sources.tables import create_small_df
from crestcast.sources.workspace import checkpoint
from tests import brute_force
from tests.brute_force import to_sorted_pandas, to_matrix
from tests.support import assert_same_rows, daily_table, day, to_sorted_rows


def test_ablation_replaces_one_feature_at_a_time(spark, odd, odd_dir, features):
    features_pdf = to_sorted_pandas(features)
    weights = odd.network("served").weights
    expected = []
    for feature_no in range(53):
        matrix = to_matrix(features_pdf)
        if feature_no:
            matrix[:, feature_no - 1] = matrix[:, feature_no - 1].mean()
        errors = brute_force.forward(weights, matrix) - features_pdf.label
        expected.append((feature_no, np.mean(errors**2), np.mean(np.abs(errors))))
    assert_same_rows(forecasts.feature_ablation(spark, odd_dir), expected)


def test_model_comparison_is_independent_of_models_per_pass(odd, features):
    models_df = odd.table("model_weights")
    multi_pass_df = evaluation.compare_models(features, models_df, per_pass=1)
    assert_same_rows(multi_pass_df, evaluation.compare_models(features, models_df))


def test_ridge_matches_penalised_least_squares(spark, odd_dir, tmp_path):
    features_pdf = to_sorted_pandas(samples.scaled_features(spark, odd_dir))
    design_matrix = np.column_stack(
        [np.ones(len(features_pdf)), to_matrix(features_pdf, "scaled")]
    )
    train_mask = (features_pdf.split == "train").to_numpy()
    penalties = np.sqrt(0.01 * train_mask.sum()) * np.eye(53)[1:]
    targets = np.r_[features_pdf.label[train_mask], np.zeros(52)]
    solution, *_ = np.linalg.lstsq(
        np.vstack([design_matrix[train_mask], penalties]), targets
    )

    actual_pdf = to_sorted_pandas(
        experiments.ridge_baseline(spark, odd_dir, str(tmp_path))
    )
    assert actual_pdf.predicted.to_numpy() == pytest.approx(
        design_matrix @ solution, rel=1e-8
    )
    saved_model = spark.read.parquet(f"{tmp_path}/coefficients").first()
    assert [saved_model.intercept, *saved_model.coefficients] == pytest.approx(
        solution, abs=1e-8
    )


@pytest.fixture(scope="module")
def windows_with_news(odd):
    return checkpoint(with_recent_news(odd.windows(), odd.headlines()))


def test_direction_inputs_are_finite_and_do_not_leak_target(windows_with_news):
    inputs_pdf = to_sorted_pandas(direction.with_direction_inputs(windows_with_news))
    assert len(inputs_pdf) == sum(
        max(highs) > 0 for highs in to_sorted_pandas(windows_with_news).highs
    )
    assert list(inputs_pdf.rose) == [
        row.target > row.highs[row.highs > 0][-1] for row in inputs_pdf.itertuples()
    ]
    masked_target_df = direction.with_direction_inputs(
        windows_with_news.withColumn("target", F.lit(1.0))
    )
    assert np.isfinite(to_matrix(inputs_pdf, "inputs")).all()
    assert np.array_equal(
        to_matrix(to_sorted_pandas(masked_target_df), "inputs"),
        to_matrix(inputs_pdf, "inputs"),
    )


@pytest.mark.parametrize(
    ("learned_from", "chance"), [("false", 0.5), ("rose", 1), ("NOT rose", 0)]
)
def test_direction_handles_single_class_or_empty_training_set(
    windows_with_news, learned_from, chance
):
    inputs_df = direction.with_direction_inputs(windows_with_news)
    predictions_df = direction.predict_direction(
        inputs_df, direction.fit_direction(inputs_df.where(learned_from))
    )
    assert_same_rows(predictions_df.select("probability").distinct(), [(chance,)])


def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(2)
    scores = rng.uniform(size=500).round(2)
    labels = rng.uniform(size=500) < scores
    rows = zip(labels.tolist(), scores.tolist(), strict=True)
    df = create_small_df(spark, rows, "rose boolean, probability double")
    assert_same_rows(
        direction.area_under_roc(df), [(500, brute_force.auc(labels, scores))]
    )


def normalize_windows(windows_pdf):
    highs = to_matrix(windows_pdf, "highs")
    return highs / highs.mean(axis=1, keepdims=True)


@pytest.mark.parametrize(
    "folder", ["odd_dir", pytest.param("data_dir", marks=pytest.mark.slow)]
)
def test_centroids_equal_cluster_means(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    shapes = normalize_windows(
        to_sorted_pandas(build_trading_windows(Dataset(spark, folder).daily()))
    )
    clusters_pdf = to_sorted_pandas(
        experiments.window_shape_clusters(spark, folder, str(tmp_path))
    )
    assert set(clusters_pdf.cluster_no) == set(range(8))
    centroids = np.array(
        [
            shapes[clusters_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(8)
        ]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[clusters_pdf.index, clusters_pdf.cluster_no]
    )
    assert np.mean(distances.argmin(axis=1) == clusters_pdf.cluster_no) >= 0.98
    assert np.sum(clusters_pdf.distance**2) < 0.6 * np.sum(
        (shapes - shapes.mean(axis=0)) ** 2
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), list(enumerate(centroids.tolist()))
    )


@pytest.mark.parametrize(("rare", "clusters"), [(0, 1), (1, 2), (5, 3)])
def test_rare_shapes_among_duplicates_form_separate_clusters(spark, rare, clusters):
    points = [[0.3, 0.7]] * 20_000 + [[float(n), 2.0] for n in range(rare)]
    rows = [("A", day(n), point) for n, point in enumerate(points)]
    shapes_df = create_small_df(
        spark, rows, "ticker string, end_date date, shape array<double>"
    )
    assert (
        len(clustering.find_clusters(checkpoint(shapes_df), count=3).centres)
        == clusters
    )


def test_clustering_is_independent_of_partitioning(odd):
    shapes_df = checkpoint(clustering.with_shape(build_trading_windows(odd.daily())))
    original, repartitioned = (
        clustering.find_clusters(df) for df in (shapes_df, shapes_df.repartition(3))
    )
    assert original.centres == pytest.approx(repartitioned.centres)


def exact_neighbours(windows_pdf):
    """Yield each ticker and all candidates for its latest window, with distance and next ratio."""
    shapes = normalize_windows(windows_pdf)
    ratios = windows_pdf.target / to_matrix(windows_pdf, "highs")[:, -1]
    for probe in windows_pdf.groupby("ticker").tail(1).itertuples():
        is_candidate = (windows_pdf.ticker != probe.ticker) & (
            windows_pdf.target_date <= probe.end_date
        )
        distances = np.linalg.norm(shapes - shapes[probe.Index], axis=1)
        candidates_pdf = windows_pdf.assign(distance=distances, next_ratio=ratios)[
            is_candidate
        ]
        yield probe.ticker, candidates_pdf.set_index(
            ["ticker", "end_date"]
        ).sort_values("distance")


def test_tiled_search_without_beam_is_exact(spark):
    rng = np.random.default_rng(4)
    series = {f"FLAT{n}": dict.fromkeys(range(10 * n, 90), 2.0) for n in range(1, 4)}
    # T0 and T1 end before the other tickers have a window, so T0 has no candidates and T1 has one.
    date_spans = [(1, 32), (1, 34), *((10, length) for length in range(60, 160, 10))]
    for i, (start_day, length) in enumerate(date_spans):
        highs = np.exp(rng.normal(0, 0.02, length).cumsum())
        series[f"T{i}"] = dict(enumerate(highs.tolist(), start_day))
    windows_df = build_trading_windows(daily_table(spark, **series))
    actual_df = neighbours.find_nearest_windows(windows_df, beam=None, tile_rows=40)
    expected = [
        (ticker, match_no, distance)
        for ticker, candidates_pdf in exact_neighbours(to_sorted_pandas(windows_df))
        for match_no, distance in enumerate(candidates_pdf.distance[:5], 1)
    ]
    assert [ticker for ticker, *_ in expected].count("T1") == 1
    assert_same_rows(actual_df.select("ticker", "match_no", "distance"), expected)


def test_exact_search_finds_neighbours_outside_beam(spark):
    walks = np.exp(np.random.default_rng(6).normal(0, 0.02, (12, 130)).cumsum(axis=1))
    series = {f"T{i}": dict(enumerate(walk.tolist())) for i, walk in enumerate(walks)}
    windows_df = build_trading_windows(daily_table(spark, **series))
    actual_df = neighbours.find_nearest_windows(windows_df, beam=1, exact=True)
    expected = [
        (ticker, match_no, distance)
        for ticker, candidates_pdf in exact_neighbours(to_sorted_pandas(windows_df))
        for match_no, distance in enumerate(candidates_pdf.distance[:5], 1)
    ]
    assert_same_rows(actual_df.select("ticker", "match_no", "distance"), expected)


@pytest.mark.parametrize(
    "tile_rows", [2, neighbours.TILE_ROWS], ids=["thin slabs", "thick slabs"]
)
def test_exact_search_emits_only_top_k_pairs_per_chunk(spark, tile_rows):
    walks = np.exp(np.random.default_rng(7).normal(0, 0.02, (10, 280)).cumsum(axis=1))
    series = {
        f"T{i}": dict(enumerate(walk.tolist(), 10)) for i, walk in enumerate(walks)
    }
    series |= {
        f"FLAT{days}": dict.fromkeys(range(days), 2.0) for days in (32, 34, 90, 95)
    }
    windows_df = checkpoint(build_trading_windows(daily_table(spark, **series)))
    pairs_pdf = neighbours.generate_candidate_pairs(
        windows_df, tile_rows=tile_rows, exact=True
    ).toPandas()
    num_chunks = max(4, np.ceil(windows_df.count() / (4 * tile_rows)))
    for ticker, candidates_pdf in exact_neighbours(to_sorted_pandas(windows_df)):
        distances = sorted(pairs_pdf.distance[pairs_pdf.ticker == ticker])
        assert distances[:5] == pytest.approx(candidates_pdf.distance[:5].tolist())
        assert len(distances) <= 5 * num_chunks
    assert not pairs_pdf.duplicated(["ticker", "match_ticker", "match_end_date"]).any()


def test_search_matches_every_probe_with_heavily_duplicated_shape(spark):
    series = {
        f"FLAT{n}": dict.fromkeys(range(400 * n, 5000 + n), 2.0) for n in range(4)
    }
    series["EARLY"] = dict.fromkeys(range(-100, 35), 4.0)
    actual_df = neighbours.find_nearest_windows(
        build_trading_windows(daily_table(spark, **series))
    )
    matches_df = actual_df.where(
        "distance = 0 AND ticker <> match_ticker AND match_end_date < end_date"
    )
    expected = [(ticker, 3 if ticker == "EARLY" else 5) for ticker in series]
    assert_same_rows(matches_df.groupBy("ticker").count(), expected)


@pytest.mark.slow
def test_default_search_has_high_recall(spark, data_dir):
    ground_truth = dict(
        exact_neighbours(
            to_sorted_pandas(build_trading_windows(Dataset(spark, data_dir).daily()))
        )
    )
    actual = to_sorted_rows(experiments.similar_windows(spark, data_dir))
    assert len(actual) == sum(
        min(5, len(candidates_pdf)) for candidates_pdf in ground_truth.values()
    )
    hits = 0
    for ticker, _, _, match_ticker, match_end_date, distance, next_ratio in actual:
        match = ground_truth[ticker].loc[(match_ticker, match_end_date)]
        assert (distance, next_ratio) == pytest.approx(
            (match.distance, match.next_ratio)
        )
        hits += distance <= ground_truth[ticker].distance.iloc[:5].max() * 1.05 + 1e-9
    assert hits >= 0.95 * len(actual)


@pytest.mark.slow
def test_candidates_per_probe_stay_bounded_with_10x_tickers(spark):
    def build_random_windows(num_tickers):
        walks = np.exp(
            np.random.default_rng(5).normal(0, 0.02, (num_tickers, 330)).cumsum(axis=1)
        )
        series = {
            f"T{i}": dict(enumerate(walk.tolist())) for i, walk in enumerate(walks)
        }
        return checkpoint(build_trading_windows(daily_table(spark, **series)))

    small_df = build_random_windows(20)
    large_df = build_random_windows(200)
    pairs_pdf = neighbours.generate_candidate_pairs(large_df).toPandas()
    assert (
        len(pairs_pdf) / 200
        < 1.5 * neighbours.generate_candidate_pairs(small_df).count() / 20
    )
    top_k_pdf = pairs_pdf.sort_values("distance").groupby("ticker").head(5)
    kth_distances = {
        ticker: pdf.distance.iloc[4]
        for ticker, pdf in exact_neighbours(to_sorted_pandas(large_df))
    }
    assert (
        np.mean(top_k_pdf.distance <= 1.05 * top_k_pdf.ticker.map(kth_distances)) >= 0.9
    )
