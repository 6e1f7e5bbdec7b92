"""Input table schemas and loading, plus small DataFrames built from in-memory values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestcast.sources.parquet import read_table

# News feed fields and price file fields, in CSV column order.
NEWS_FIELDS = ("row_index", "headline", "url", "publisher", "published", "ticker")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
PRICE_FIELDS = ("trade_date", *PRICE_COLUMNS, "volume")

NEWS_SCHEMA = ", ".join(f"{name} string" for name in NEWS_FIELDS)
_PRICE_COLUMNS_DDL = ", ".join(f"{name} double" for name in PRICE_COLUMNS)
PRICE_SCHEMA = (
    f"file_path string, trade_date string, {_PRICE_COLUMNS_DDL}, volume bigint"
)

SCHEMAS = {
    "analyst_headlines": NEWS_SCHEMA,
    "partner_headlines": NEWS_SCHEMA,
    "daily_prices": PRICE_SCHEMA,
    "watchlist": "ticker string",
    "news_files": "file_path string, feed string, csv_text string",
    "price_files": "file_path string, csv_text string",
    "price_updates": f"update_id bigint, received_at timestamp_ltz, {PRICE_SCHEMA}",
    "labeled_headlines": "label_id bigint, headline string, sentiment string",
    "sentiment_terms": "term string, weight int",
    "model_weights": "model_name string, weights array<double>",
    "shard_states": "run_id bigint, round_no int, shard_no int, weights array<float>",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return read_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as settings or weights.

    Converting through Arrow gives the planner the table's size and avoids using a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
