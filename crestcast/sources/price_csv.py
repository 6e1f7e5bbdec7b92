"""Price CSV files, named by ticker: a header, then a date, five prices and the volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.functions.arrays import evaluate_once
from crestcast.functions.parsing import (
    strict_date,
    strict_decimal,
    strict_integer,
    ticker_of,
)
from crestcast.sources import csv_lines
from crestcast.sources.csv_lines import CSV_OPTIONS, Paths
from crestcast.sources.tables import PRICE_FIELDS, PRICE_COLUMNS
from crestcast.sources.text_files import write_text_files


def read_price_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse all lines of the price files into typed columns, including malformed lines.

    An unparseable field becomes null and the other fields are kept. `malformed` is set when
    the raw `line` has an unparseable field or does not have exactly seven fields.
    """
    raw_df = csv_lines.split_fields(
        csv_lines.read_lines(spark.read, paths), PRICE_FIELDS
    )
    typed_df = raw_df.select(
        "file_path",
        ticker_of(F.col("file_path")).alias("ticker"),
        evaluate_once(strict_date(F.col("trade_date"))).alias("price_date"),
        *(strict_decimal(F.col(name)).alias(name) for name in PRICE_COLUMNS),
        strict_integer(F.col("volume")).alias("volume"),
        "malformed",
        "line",
    )
    null_checks = [F.isnull(name) for name in ("price_date", *PRICE_COLUMNS, "volume")]
    return typed_df.withColumn("malformed", F.greatest("malformed", *null_checks))


def write_price_files(prices_df: DataFrame, output_dir: str) -> str:
    """Export raw prices to a new directory, one CSV file per `file_path`; return `output_dir`."""
    # A line break inside an invalid date would split the record across two lines.
    sanitized_df = prices_df.withColumn(
        "trade_date", F.regexp_replace("trade_date", r"[\r\n]", " ")
    )
    lines_df = sanitized_df.select(
        "file_path", F.to_csv(F.struct(*PRICE_FIELDS), CSV_OPTIONS).alias("text")
    )
    return write_text_files(lines_df, output_dir, header=",".join(PRICE_FIELDS))
