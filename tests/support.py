"""Helpers for building small test inputs and comparing full result sets."""

import datetime as dt
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crestcast.sources.tables import SCHEMAS, create_small_df


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that a table matches another table or a list of tuples, ignoring row order."""
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=number - 1)


def at(number: int, hour: int = 12) -> dt.datetime:
    """Return the UTC timestamp for the given hour on `day(number)`."""
    return dt.datetime.combine(day(number), dt.time(hour), dt.UTC)


def daily_table(
    spark: SparkSession, **highs_by_ticker: dict[int, float | None]
) -> DataFrame:
    """Build a DataFrame of daily highs from a {day number: high} mapping per ticker."""
    rows = [
        (ticker, day(n), high)
        for ticker, highs in highs_by_ticker.items()
        for n, high in highs.items()
    ]
    return create_small_df(spark, rows, "ticker string, price_date date, high double")


def headline_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of scored headlines without the headline text."""
    schema = "ticker string, published_at timestamp, sentiment_label int, sentiment_score double"
    return create_small_df(spark, rows, schema)


def price_row(ticker: str, number: int, high: float | None) -> tuple:
    """Build a raw price row with the given high, leaving the other prices and volume null."""
    return (
        f"p/{ticker}.csv",
        day(number).isoformat(),
        None,
        high,
        None,
        None,
        None,
        None,
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_output_rows(df: DataFrame, node_prefix: str) -> int:
    """Sum `numOutputRows` over the plan nodes whose names start with `node_prefix`.

    The DataFrame must already have been collected.
    """
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    for node in nodes:
        if node.nodeName().startswith(node_prefix):
            row_count += node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_count


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-4
        )
    return left == right


def _sort_key(value):
    """Return a nulls-first sort key, rounding floats to ignore floating-point noise."""
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6e}"))
    return (0, 0) if value is None else (1, value)
