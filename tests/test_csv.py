"""Test reading and writing CSV files. All malformed input is synthetic."""

import itertools
import random

import pytest
from pyspark.errors import PythonException

from crestcast.sources import csv_lines, filesystem, news_csv, price_csv
from crestcast.sources.tables import (
    NEWS_FIELDS,
    NEWS_SCHEMA,
    PRICE_SCHEMA,
    SCHEMAS,
    create_small_df,
)
from crestcast.sources.text_files import write_text_files
from tests.support import assert_same_rows, day, price_row

SPECIAL_CHARS = ['"', ",", "\\", " ", "\t", "a", "é", "#", "'"]


def all_texts(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def format_csv_field(field, force_quotes):
    needs_quotes = force_quotes or '"' in field or "," in field
    return '"' + field.replace('"', '""') + '"' if needs_quotes else field


def deliver(spark, tmp_path, text):
    files_df = create_small_df(
        spark, [("a/b.csv", "wire", text)], SCHEMAS["news_files"]
    )
    return news_csv.read_news_files(
        spark, news_csv.unpack_news_files(files_df, f"{tmp_path}/in box")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_correctly_quoted_fields_round_trip(spark, tmp_path, line_end):
    rng = random.Random(1)
    texts = all_texts(SPECIAL_CHARS, 3) + [""] * 200
    records = [
        rng.choices(texts, k=rng.choice([1, 2, 5, 6, 6, 6, 7])) for _ in range(5000)
    ]
    lines = [
        ",".join(format_csv_field(field, rng.random() < 0.2) for field in record)
        for record in records
    ]
    expected = [
        (*[field or None for field in (record + [""] * 6)[:6]], len(record) != 6)
        for record, line in zip(records, lines, strict=True)
        if line
    ]
    news_df = deliver(spark, tmp_path, line_end.join(["header", *lines]))
    assert_same_rows(news_df.select(*NEWS_FIELDS, "malformed"), expected)


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path):
    news_df = deliver(
        spark, tmp_path, '"open header\n1,"open,u,p,t,A\n2,a"b,u,p,t,A\n3,h,u,p,t,A\n'
    )
    assert news_df.count() == 3
    valid_df = news_df.filter("row_index = '3'").select(
        "file_path", "feed", "ticker", "malformed"
    )
    assert_same_rows(valid_df, [("a/b.csv", "wire", "A", False)])


@pytest.mark.parametrize("header", ["", "  ", "1,h,u,p,t,A"])
def test_skips_only_header_and_empty_lines(spark, settings, tmp_path, header):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text(
            f"{header}\n1,x\ufdd0y,u,p,t,A\n \t \r\n\n\r\n\ufdd0"
        )
    news_df = news_csv.read_news_files(spark, f"{tmp_path}/in")
    actual_df = csv_lines.quarantine_malformed(news_df, f"{tmp_path}/aside").select(
        "row_index", "headline", "ticker"
    )
    expected_per_file = [("1", "x﷐y", "A"), (" \t ", None, None), ("﷐", None, None)]
    assert_same_rows(actual_df, expected_per_file * 2)
    malformed_rows = itertools.product(["a.csv", "b.csv"], [" \t ", "\ufdd0"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/aside"), list(malformed_rows))


@pytest.mark.parametrize("remote", [False, True])
def test_unpack_preserves_special_file_names(spark, tmp_path, remote):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.names.link./in", tmp_path.as_uri()
    )
    ticker_by_path = {
        "p/NYSE:ABC.csv": "NYSE:ABC",
        "p/ABC.deflate": "ABC",
        "p/É%41+.csv.gz": "É%41+",
        "p/file_path=x/ABC.csv": "ABC",
        "p/file_path=x/part-1.csv": "part-1",
        "p/A[1]{2}*?#.csv": "A[1]{2}*?#",
    }
    files_df = create_small_df(
        spark,
        [(path, "header\nline") for path in ticker_by_path],
        SCHEMAS["price_files"],
    )
    output_dir = csv_lines.unpack(
        files_df, "viewfs://names/in/box" if remote else f"{tmp_path}/box"
    )
    prices_df = csv_lines.relativize_file_paths(
        price_csv.read_price_files(spark, output_dir), output_dir
    )
    assert_same_rows(
        prices_df.select("file_path", "ticker"), list(ticker_by_path.items())
    )


def test_rejects_directory_not_shared_with_executors(spark, monkeypatch, tmp_path):
    # Simulate executors on separate hosts, where tasks cannot see the output directory.
    monkeypatch.setattr(filesystem, "create_file", lambda *_: None)
    lines_df = create_small_df(spark, [("a.csv", "x")], "file_path string, text string")
    with pytest.raises(PythonException, match="does not share the folder"):
        write_text_files(lines_df, f"{tmp_path}/out")


def test_quarantine_keeps_path_and_raw_text(spark, tmp_path):
    news_df = deliver(spark, tmp_path, 'h\r\n1,"cut, short"\r\n2,h,u,p,t,A\r\n')
    assert csv_lines.quarantine_malformed(news_df, f"{tmp_path}/aside").count() == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/aside"), [("a/b.csv", '1,"cut, short"')]
    )


def test_feed_export_round_trips_all_values(spark, tmp_path):
    texts = [
        *all_texts([*SPECIAL_CHARS, "\n", "\r"], 3),
        None,
        "null",
        "\\N",
        "\ufdd0",
        "x" * 50_000,
    ]
    rows = [(text,) * 6 for text in texts]
    feed_df = create_small_df(spark, rows, NEWS_SCHEMA)
    output_dir = news_csv.write_feeds({"wire": feed_df}, f"{tmp_path}/feeds")
    assert_same_rows(news_csv.read_feeds(spark, output_dir, multiline=True), rows)


def test_price_export_writes_one_file_per_path(spark, tmp_path):
    rows = [
        price_row("BRK.B", 1, 0.1 + 0.2),
        price_row("BRK.B", 2, 1e-7),
        price_row("A", 1, None),
    ]
    output_dir = price_csv.write_price_files(
        create_small_df(spark, rows, PRICE_SCHEMA), f"{tmp_path}/out"
    )
    assert sorted(path.name for path in (tmp_path / "out/p").iterdir()) == [
        "A.csv",
        "BRK.B.csv",
    ]
    prices_df = price_csv.read_price_files(spark, output_dir).select(
        "ticker", "price_date", "high_price"
    )
    expected = [("BRK", day(1), 0.1 + 0.2), ("BRK", day(2), 1e-7), ("A", day(1), None)]
    assert_same_rows(prices_df, expected, tolerance=0)


def test_preserves_paths_on_filesystem_writable_only_by_spark(spark, odd, tmp_path):
    mount_key = f"fs.viewfs.mounttable.remote.link./{tmp_path.name}"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    def write_and_read(base_dir):
        news_dir = news_csv.unpack_news_files(
            odd.table("news_files"), f"{base_dir}/news"
        )
        prices_dir = price_csv.write_price_files(
            odd.table("daily_prices"), f"{base_dir}/prices"
        )
        prices_df = csv_lines.relativize_file_paths(
            price_csv.read_price_files(spark, prices_dir), prices_dir
        )
        return news_csv.read_news_files(spark, news_dir), prices_df

    remote_dfs = write_and_read(f"viewfs://remote/{tmp_path.name}/remote")
    for remote_df, local_df in zip(
        remote_dfs, write_and_read(f"{tmp_path}/local"), strict=True
    ):
        assert_same_rows(remote_df, local_df)
    assert (
        len(list((tmp_path / "remote/prices/file_path=p%2FBBB.csv").glob("part-*")))
        == 1
    )


def test_large_file_split_across_partitions_skips_only_header(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = [f"{day(n)},1,{n},1,1,1,3000000000" for n in range(1, 1001)]
    (tmp_path / "BIG.csv").write_text("\r\n".join(["header", *lines]))
    prices_df = price_csv.read_price_files(spark, [str(tmp_path / "BIG.csv")])
    assert prices_df.rdd.getNumPartitions() > 4
    expected = [(n, 3_000_000_000, False) for n in range(1, 1001)]
    assert_same_rows(prices_df.select("high_price", "volume", "malformed"), expected)


def test_write_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    traversal_df = create_small_df(
        spark, [("../outside", "x")], "file_path string, text string"
    )
    with pytest.raises(FileExistsError):
        write_text_files(traversal_df, str(tmp_path))
    with pytest.raises(PythonException, match="outside the output folder"):
        write_text_files(traversal_df, f"{tmp_path}/new")
