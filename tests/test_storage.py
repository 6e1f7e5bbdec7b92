"""Tests for Parquet outputs, versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crestcast.sources import workspace
from crestcast.sources.parquet import read_table, write_table
from crestcast.sources.tables import create_small_df
from crestcast.sources.versioned import VersionedTable
from tests.support import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_df(spark, rows, "name string, value int")


@pytest.mark.parametrize("partition_by", [(), ["name"]])
def test_write_table_overwrites_previous_output(spark, table, tmp_path, partition_by):
    write_table(table(("a", 1), ("b", 2)), str(tmp_path), partition_by)
    assert_same_rows(
        write_table(table(("c", 3)), str(tmp_path), partition_by), [("c", 3)]
    )
    assert read_table(spark, str(tmp_path)).count() == 1


def test_write_table_refuses_to_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "AAA.csv").write_text("kept")
    for path in (tmp_path, tmp_path / "AAA.csv"):
        with pytest.raises(FileExistsError, match="AAA.csv"):
            write_table(table(("a", 1)), str(path))
    assert (tmp_path / "AAA.csv").read_text() == "kept"


def test_read_applies_latest_upsert_or_delete_per_key(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ["name"])
    store.commit(table(("a", 1), ("b", 2), ("c", 3)))
    store.commit(table(("a", 4), ("d", 5)), deleted=table(("b", 0), ("c", 0)))
    store.commit(table(("a", None), ("c", 6)))
    reopened_store = VersionedTable(spark, str(tmp_path), ["name"])
    assert_same_rows(reopened_store.read(), [("a", None), ("c", 6), ("d", 5)])


def test_failed_commit_leaves_table_unchanged(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ["name"])
    store.replace(table(("a", 1)))
    failing_df = spark.range(1).select(
        F.lit("a").alias("name"), F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(failing_df.toDF("name", "value"))
    assert_same_rows(store.read(), [("a", 1)])
    store.commit(table(("a", 9)))
    next(tmp_path.glob("*changes/rows/_SUCCESS")).unlink()
    assert_same_rows(store.read(), [("a", 1)])
    store.commit(table(("a", 2)))
    assert_same_rows(store.read(), [("a", 2)])


def test_replayed_commits_are_skipped_across_compaction(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path), compact_after=2)
    for batch_id in (0, 0, 1, 1, 2, 2, 3):
        store.commit(table(("a", batch_id)), tag=f"batch{batch_id}")
    assert_same_rows(store.read(), [("a", batch_id) for batch_id in range(4)])
    assert len(store.superseded()) == 3


def test_small_changes_do_not_rewrite_large_table(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ["name"], compact_after=1)
    store.replace(table(*((str(i), i) for i in range(10_000))))
    store.commit(table(("7", 0)))
    assert store.superseded() == []


def test_large_table_compacts_changes_without_new_snapshot(spark, table, tmp_path):
    store = VersionedTable(spark, str(tmp_path), ["name"], compact_after=3)
    expected = {str(i): i for i in range(20_000)}
    store.replace(table(*expected.items()))
    for i in range(8):
        store.commit(table((str(i % 3), -i)), deleted=table((str(100 + i), 0)))
        expected[str(i % 3)] = -i
        del expected[str(100 + i)]
        assert len(list(tmp_path.iterdir())) - len(store.superseded()) <= 3
    assert len(list(tmp_path.glob("*snapshot"))) == 1
    assert_same_rows(store.read(), list(expected.items()))
    for names in (["1", "101", "500", "absent"], [], [*map(str, range(300))]):
        matched_df = store.read_for(table(*((name, 0) for name in names)))
        assert_same_rows(
            matched_df, [(name, expected[name]) for name in names if name in expected]
        )


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path))
    assert not store.exists()
    with pytest.raises(FileNotFoundError):
        store.read()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = workspace.new_scratch_path(spark, "x")
    second = workspace.new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def session_without_a_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_a_shared_folder("yarn"))


def test_local_session_creates_and_reuses_temp_dir():
    local_session = session_without_a_shared_folder("local[2]")
    shared_dir = workspace.get_shared_folder(local_session)
    assert Path(shared_dir).is_dir()
    assert workspace.get_shared_folder(local_session) == shared_dir
