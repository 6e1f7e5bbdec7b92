"""Tests for streaming jobs with late data, micro-batch boundary cases and batch replays."""

import os

import numpy as np
import pandas as pd
import pytest

from crestcast.classifiers.pretrained import batch_classifier
from crestcast.classifiers.trained import TrainedClassifier
from crestcast.classifiers.word_list import MAX_BROADCAST_TERMS, word_list_classifier
from crestcast.models.network import Network
from crestcast.operators.joins import make_ticker_filter
from crestcast.operators.splits import assign_shards_by_date
from crestcast.queries.streams import stream_online_training
from crestcast.settings import SampleSpec
from crestcast.sources.news_csv import stream_news_files
from crestcast.sources.tables import NEWS_SCHEMA, PRICE_SCHEMA, SCHEMAS, create_small_df
from crestcast.streaming import news, prices
from crestcast.streaming.training import QuarterlyTrainer
from tests import brute_force
from tests.support import assert_same_rows, at, day, price_row


class Inbox:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.spark = spark
        self.folder = str(input_dir)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows):
        create_small_df(self.spark, rows, self.schema).write.parquet(
            self.folder, mode="append"
        )


def run_with_batch_replay(start_job, job_dir):
    """Run the job, delete its last checkpoint commit to simulate a crash, and run it again."""
    start_job().awaitTermination()
    commits_dir = job_dir / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()
    start_job().awaitTermination()


def test_replayed_or_old_file_is_scored_exactly_once(spark, odd, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    (input_dir / "feed=wire").mkdir(parents=True)
    args = (
        stream_news_files(spark, str(input_dir)),
        odd.watchlist(),
        odd.classifier(),
        str(job_dir),
    )
    for name, modified_at in (("a.csv", at(300)), ("b.csv", at(1))):
        file = input_dir / "feed=wire" / name
        file.write_text("header\n" + "1,rise,u,p,2024-01-01,AAA\n" * 2)
        os.utime(file, (modified_at.timestamp(),) * 2)
        run_with_batch_replay(lambda: news.score_news_stream(*args), job_dir)
    stored_df = news.read_scored_news(spark, str(job_dir)).select(
        "file_path", "sentiment_label"
    )
    assert_same_rows(
        stored_df, [("a.csv", 1), ("a.csv", 1), ("b.csv", 1), ("b.csv", 1)]
    )


@pytest.mark.parametrize("kind", ["trained", "batch"])
def test_running_stream_supports_any_classifier_and_large_watchlist(
    spark, odd, tmp_path, kind
):
    if kind == "trained":
        train_df = create_small_df(
            spark, [("up", "bullish")], "headline string, sentiment string"
        )
        classifier = TrainedClassifier.fit(train_df, buckets=64)
    else:
        classifier = batch_classifier(
            lambda: lambda texts: (["bullish"] * len(texts), 1.0)
        )
    inbox = Inbox(spark, tmp_path / "in", NEWS_SCHEMA)
    job_dir = str(tmp_path / "job")
    salted_df = make_ticker_filter(odd.watchlist(), max_broadcast_bytes=0)(inbox.stream)
    query = news.maintain_trailing_sentiment(
        salted_df, odd.watchlist(), classifier, job_dir, 2, every="1 second"
    )
    try:
        inbox.deliver(
            *(
                ("1", "up", "u", "p", str(day(1)), ticker)
                for ticker in ("AAA", "UNWATCHED")
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = news.read_trailing_sentiment(spark, job_dir).select(
        "ticker", "span_end", "bullish"
    )
    assert_same_rows(stored_df, [("AAA", day(1), 1), ("AAA", day(2), 1)])


def test_headline_streams_support_word_list_too_large_to_broadcast(
    spark, odd, tmp_path
):
    ids_df = spark.range(MAX_BROADCAST_TERMS)
    filler_terms_df = ids_df.selectExpr(
        "translate(id, '0123456789', 'qwzxjkvbpg')", "1"
    )
    classifier = word_list_classifier(
        odd.table("sentiment_terms").union(filler_terms_df)
    )
    inbox = Inbox(
        spark, tmp_path / "in", f"file_path string, feed string, {NEWS_SCHEMA}"
    )
    args = inbox.stream, odd.watchlist(), classifier
    for headline in ("rise and surge", "fall"):
        inbox.deliver(("f", "wire", "1", headline, "u", "p", str(day(1)), "AAA"))
        run_with_batch_replay(
            lambda: news.maintain_trailing_sentiment(*args, str(tmp_path), 1), tmp_path
        )
    assert_same_rows(
        news.read_trailing_sentiment(spark, str(tmp_path)),
        [("AAA", day(1), 1, 0, 1, 0.75)],
    )
    news.score_news_stream(*args, f"{tmp_path}/scored").awaitTermination()
    scored_df = news.read_scored_news(spark, f"{tmp_path}/scored")
    assert_same_rows(
        scored_df.select("sentiment_label", "sentiment_score"),
        [(1, 5 / 6), (-1, 2 / 3)],
    )


def test_duplicate_and_stale_updates_do_not_overwrite_latest_price(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", SCHEMAS["price_updates"])
    job_dir = tmp_path / "job"
    newer = (1, at(20), *price_row("A", 1, None))
    older = (2, at(19), *price_row("A", 1, 4.0))
    for batch in ([newer], [older, newer]):
        inbox.deliver(*batch)
        run_with_batch_replay(
            lambda: prices.maintain_prices(inbox.stream, str(job_dir)), job_dir
        )
    stored_df = prices.price_table(spark, str(job_dir)).read().drop("received_at")
    assert_same_rows(stored_df, [("A", day(1), None, 1, 2)])


def test_late_prices_insert_update_and_delete_windows(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", PRICE_SCHEMA)
    job_dir = tmp_path / "job"
    spec = SampleSpec(length=2)

    def ingest_and_read_windows(highs):
        inbox.deliver(*(price_row("A", day_no, high) for day_no, high in highs.items()))
        run_with_batch_replay(
            lambda: prices.maintain_windows(inbox.stream, str(job_dir), spec), job_dir
        )
        return (
            prices.window_table(spark, str(job_dir))
            .read()
            .select("end_date", "highs", "target")
        )

    initial_df = ingest_and_read_windows({20: 1.0, 21: 2.0, 22: -3.0, 30: 4.0})
    assert_same_rows(initial_df, [(day(21), [1, 2], -3), (day(29), [0, 0], 4)])
    updated_df = ingest_and_read_windows({1: None, 22: 0.0, 29: 5.0, 30: 3.0})
    expected = [(19, [0, 0], 1), (20, [0, 1], 2), (28, [0, 0], 5), (29, [0, 5], 4)]
    assert_same_rows(
        updated_df, [(day(day_no), *window) for day_no, *window in expected]
    )


def test_news_and_prices_join_regardless_of_arrival_order(spark, odd, tmp_path):
    news_inbox = Inbox(spark, tmp_path / "news", NEWS_SCHEMA)
    price_inbox = Inbox(spark, tmp_path / "prices", PRICE_SCHEMA)
    job_dir = tmp_path / "job"
    args = (
        news_inbox.stream,
        price_inbox.stream,
        odd.watchlist(),
        odd.classifier(),
        str(job_dir),
    )

    def ingest_and_read_outcomes(news_days, highs):
        news_inbox.deliver(
            *(("1", "rise", "u", "p", str(day(day_no)), "AAA") for day_no in news_days)
        )
        price_inbox.deliver(
            *(price_row("AAA", day_no, high) for day_no, high in highs.items())
        )
        run_with_batch_replay(lambda: news.maintain_news_outcomes(*args), job_dir)
        return news.outcomes(spark, str(job_dir)).select("price_date", "next_high")

    assert_same_rows(
        ingest_and_read_outcomes([1, 5], {2: 10.0, 900: 20.0}), [(day(2), 10)]
    )
    updated_df = ingest_and_read_outcomes([1, 899], {2: 11.0, 6: 30.0, 900: 19.0})
    assert_same_rows(
        updated_df, [(day(2), 11), (day(2), 11), (day(6), 30), (day(900), 20)]
    )


def test_online_training_evaluates_each_quarter_then_trains_on_it_once(
    spark, odd_dir, features, tmp_path
):
    samples_pdf = brute_force.to_sorted_pandas(assign_shards_by_date(features))
    weights = Network.random(seed=0).weights
    expected = []
    for quarter, quarter_pdf in samples_pdf.groupby(
        pd.to_datetime(samples_pdf.end_date).dt.to_period("Q")
    ):
        residuals = brute_force.compute_residuals(weights, quarter_pdf)
        quarter_start = quarter.start_time.date()
        expected.append(
            (
                quarter_start,
                len(quarter_pdf),
                np.mean(residuals**2),
                np.mean(np.abs(residuals)),
            )
        )
        weights = brute_force.train(weights, quarter_pdf, rounds=1)

    assert_same_rows(
        stream_online_training(spark, odd_dir, str(tmp_path)), expected, 1e-6
    )
    restarted_trainer = QuarterlyTrainer(spark, str(tmp_path), Network.random(seed=9))
    restarted_trainer.finish()
    assert restarted_trainer.network().weights == pytest.approx(
        weights, rel=1e-6, abs=1e-9
    )


def test_late_samples_for_trained_quarter_are_reported(spark, tmp_path, caplog):
    schema = "ticker string, end_date date, features array<double>, label double"
    inbox = Inbox(spark, tmp_path / "in", schema)
    trainer = QuarterlyTrainer(spark, f"{tmp_path}/job", Network.random())
    assert trainer.late_samples().isEmpty()
    for days in ([1, 100], [2, 3, 101]):
        inbox.deliver(*(("A", day(day_no), [1.0] * 52, 1.0) for day_no in days))
        trainer.follow(inbox.stream).awaitTermination()
    assert_same_rows(
        trainer.history().select("quarter_start", "samples"), [(day(1), 1)]
    )
    assert_same_rows(trainer.late_samples(), [(day(1), 2)])
    assert "2 samples so far came after their quarter" in caplog.text


def test_stream_file_listing_uses_few_tasks(spark, odd, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for day_no in range(80):
        day_dir = input_dir / "feed=wire" / f"day{day_no}"
        day_dir.mkdir(parents=True)
        (day_dir / "a.csv").write_text("header\n1,rise,u,p,2024-01-01,AAA\n")
    news_df = stream_news_files(spark, str(input_dir))
    query = news.score_news_stream(news_df, odd.watchlist(), odd.classifier(), job_dir)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 20
    assert news.read_scored_news(spark, job_dir).count() == 80


def test_windows_keep_max_high_without_stateful_operators(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", PRICE_SCHEMA)
    job_dir = str(tmp_path / "job")
    for highs in ({1: 1.0, 2: None, 3: 3.0}, {1: None, 2: 2.0, 3: 2.5}):
        inbox.deliver(*(price_row("A", day_no, high) for day_no, high in highs.items()))
        query = prices.maintain_windows(inbox.stream, job_dir, SampleSpec(length=2))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    stored_df = prices.window_table(spark, job_dir).read()
    assert_same_rows(stored_df.select("highs", "target"), [([1, 2], 3)])


def test_outcomes_batch_reads_each_stored_join_side_once(
    spark, odd, tmp_path, monkeypatch
):
    tables_read = []
    original_read_for = news.VersionedTable.read_for

    def spy_read_for(table, keys_df):
        tables_read.append(os.path.basename(table.folder))
        return original_read_for(table, keys_df)

    monkeypatch.setattr(news.VersionedTable, "read_for", spy_read_for)
    news_inbox = Inbox(spark, tmp_path / "news", NEWS_SCHEMA)
    price_inbox = Inbox(spark, tmp_path / "prices", PRICE_SCHEMA)
    job_dir = str(tmp_path / "job")
    args = (
        news_inbox.stream,
        price_inbox.stream,
        odd.watchlist(),
        odd.classifier(),
        job_dir,
    )
    for high in (2.0, 3.0):
        tables_read.clear()
        news_inbox.deliver(("1", "rise", "u", "p", str(day(1)), "AAA"))
        price_inbox.deliver(price_row("AAA", 2, high))
        news.maintain_news_outcomes(*args).awaitTermination()
    assert sorted(tables_read) == ["headlines", "highs"]
    assert_same_rows(
        news.outcomes(spark, job_dir).select("next_high"), [(3.0,), (3.0,)]
    )
