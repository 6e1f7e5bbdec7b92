"""Tests for end-to-end runs, resuming and the CLI, using synthetic headlines and prices."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crestcast import cli
from crestcast.plans.stages import run_stages
from crestcast.queries.catalog import discover_queries
from crestcast.queries.news import scored_headlines
from crestcast.queries.training import average_weights
from tests.support import assert_same_rows, day


class FakeStages:
    """Three-stage fake pipeline that records executed stages and can inject a mid-stage failure."""

    def __init__(self, spark, output_dir):
        self.spark, self.folder = spark, str(output_dir)

    def attempt(self, failing_stage=None, resume=False):
        self.ran = []

        def run_stage(path):
            self.ran.append(Path(path).name)
            Path(path).mkdir(exist_ok=True)
            if Path(path).name == failing_stage:
                raise RuntimeError("stopped")

        return run_stages(
            self.spark, dict.fromkeys("abc", run_stage), self.folder, resume
        )

    def fail(self, failing_stage, resume=False):
        with pytest.raises(RuntimeError, match="stopped"):
            self.attempt(failing_stage, resume)


def test_run_stops_at_first_failure_and_resumes_from_failed_stage(spark, tmp_path):
    stages = FakeStages(spark, tmp_path)
    stages.fail("b", resume=True)
    assert stages.ran == ["a", "b"]
    assert stages.attempt(resume=True) == {"a": 1, "b": 2, "c": 2}
    assert stages.ran == ["b", "c"]
    assert stages.attempt(resume=True) == {"a": 1, "b": 2, "c": 2}
    assert stages.attempt() == {"a": 4, "b": 4, "c": 4}


@pytest.mark.parametrize(
    ("failing", "redone"), [("a", ["a", "b", "c"]), ("b", ["b", "c"])]
)
def test_resume_ignores_stale_output_from_earlier_run(spark, tmp_path, failing, redone):
    stages = FakeStages(spark, tmp_path)
    stages.attempt()
    stages.fail(failing)
    stages.attempt(resume=True)
    assert stages.ran == redone


def test_news_job_writes_globally_sorted_output(spark, settings, odd_dir, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scored_headlines(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (row["ticker"], row["published_at"] is not None, row["published_at"])
        for row in rows
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_reports_training_rounds_without_valid_shard_state(
    spark, odd_dir, tmp_path, caplog
):
    average_weights(spark, odd_dir, str(tmp_path))
    errors_df = spark.read.parquet(f"{tmp_path}/errors")
    assert_same_rows(errors_df, [(2, 1, "none of the 8 shard states is usable")])
    assert "no usable shard state" in caplog.text


def test_cli_retrain_resume_and_forecast(spark, odd_dir, tmp_path):
    (tmp_path / "prices").mkdir()
    for ticker in ("AAA", "BBB"):
        price_lines = [f"{day(n)},1,{10 + n / 10},1,1,1,100" for n in range(1, 41)]
        (tmp_path / f"prices/{ticker}.csv").write_text(
            "\n".join(["header", *price_lines])
        )
    news_lines = [
        f'{n},"Shares rise, again",u,p,{day(n)},{prefix}'
        for n in (20, 30)
        for prefix in "AB"
    ]
    (tmp_path / "news.csv").write_text(
        "\n".join(["header", *(f"{line}AA" for line in news_lines)])
    )

    prices_arg = f"--prices {tmp_path}/prices"
    run_dir = f"{tmp_path}/run"
    save_dir = f"{tmp_path}/saved"
    train_command = (
        f"train --tickers AAA --news {tmp_path}/news.csv {prices_arg} --output {run_dir} --save {save_dir} "
        f"--word-list {odd_dir}/sentiment_terms.parquet --length 5 --horizon 2 --rounds 2"
    )

    def run_training(*options):
        cli.main([*train_command.split(), *options])
        return tuple(spark.read.parquet(save_dir).first())

    def list_output_files():
        patterns = (
            "scored_headlines/part-*",
            "training_samples/part-*",
            "model/rounds-*/*/part-*",
        )
        return [sorted(Path(run_dir).glob(pattern)) for pattern in patterns]

    initial_summary = run_training()
    assert initial_summary[:3] == (2, 68, 68)
    assert initial_summary[3] + initial_summary[4] == 68
    assert run_training("--store-rounds") == pytest.approx(initial_summary)

    files_before_resume = list_output_files()
    (tmp_path / "run/model/_FINISHED_BY_0002").unlink()
    assert run_training("--store-rounds", "--resume") == pytest.approx(initial_summary)
    assert all(files_before_resume)
    assert list_output_files() == files_before_resume

    def run_forecast(options=""):
        cli.main(
            f"forecast --run {run_dir} {prices_arg} --save {save_dir} {options}".split()
        )
        return sorted(spark.read.parquet(save_dir).collect())

    baseline = run_forecast()
    assert [row[:5] for row in baseline] == [
        (symbol, day(40), day(42), 0, 0) for symbol in ("AAA", "BBB")
    ]
    (tmp_path / "fresh.csv").write_text("header" + f"\n1,Fraud,u,p,{day(40)},AAA" * 2)
    scoring_args = f"--tickers AAA --word-list {odd_dir}/sentiment_terms.parquet"
    updated = run_forecast(
        f"--news {tmp_path}/fresh.csv {tmp_path}/news.csv {scoring_args}"
    )
    assert (updated[0].news_items, updated[0].delivered_headlines) == (1, 1)
    assert updated[0].predicted != pytest.approx(baseline[0].predicted)
    assert updated[1].predicted == pytest.approx(baseline[1].predicted)
    with pytest.raises(SystemExit):
        run_forecast(f"--news {tmp_path}/fresh.csv")


def test_cli_lists_and_runs_queries_by_name(spark, odd_dir, capsys):
    cli.main(["list"])
    assert "price_gaps" in capsys.readouterr().out
    cli.main(["query", "price_gaps", "--data", odd_dir])
    assert "HALT" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", odd_dir])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"(?m)^\| `(\w+)`", query_docs)) == set(discover_queries())
