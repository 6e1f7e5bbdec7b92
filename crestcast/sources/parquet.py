"""Readers and writers for the Parquet tables that pass results between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crestcast.sources import filesystem


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and return the written table.

    Raises `FileExistsError` if the path contains anything but Spark's Parquet output, so that a
    mistyped argument cannot delete input files.
    """
    spark = df.sparkSession
    unexpected_entries = [
        name
        for name in filesystem.list_names(spark, path)
        if _is_unexpected_entry(name, df.columns)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not an earlier output"
        )
    return _write(df, path, "overwrite", partition_by)


def create_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and return the written table. Fails if the path already exists."""
    return _write(df, path, "errorifexists", partition_by)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write to `path` completed, based on its `_SUCCESS` marker."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def _write(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return read_table(df.sparkSession, path, df.schema).select(*df.columns)


def _is_unexpected_entry(name: str, columns: Sequence[str]) -> bool:
    is_data = name.startswith("part-") and name.endswith(".parquet")
    is_partition = "=" in name and name.partition("=")[0] in columns
    return not (is_data or is_partition or name.startswith(("_", ".spark-staging")))
