"""Corpus table I/O and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.operators.ranking import top_n_per_group
from crestcast.sources.parquet import create_table, read_table
from crestcast.sources.workspace import new_scratch_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table_name>.parquet`."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Select the key, cast to bigint, and the text of every row."""
    return docs.select(F.col(key_col).cast("bigint"), text_or_empty())


def text_column_updates(
    docs: DataFrame, new_text: Column, within: str = ""
) -> dict[str, Column]:
    """Build updates for `text` and, if present, `n_chars` where `new_text` is not null."""
    updates = {"text": F.coalesce(new_text, f"{within}text")}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, f"{within}n_chars")
    return updates


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the rows as a table in shared scratch storage, so they survive executor loss."""
    return create_table(rows, new_scratch_path(rows.sparkSession, label))


def join_by_id(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Deduplicate documents by `doc_id` and join each to at most one decision.

    Among rows with the same id, the one with the longest text is kept. Each task drops its
    duplicates before the shuffle, so repeated ids do not skew the join.
    """
    # Force a sort-merge join: decisions grow with the corpus, but Spark could broadcast them based
    # on a size estimate alone.
    return _deduplicate_by_id(docs).join(decisions.hint("merge"), "doc_id", how)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, checking the ids first to skip the sort if they are unique."""
    if (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return docs
    nested = docs.select("doc_id", F.struct("*").alias("row"))
    sort_keys = (F.length("row.text").desc(), F.xxhash64(F.to_json("row")))
    other_cols = (
        F.col("row")[name].alias(name) for name in docs.columns if name != "doc_id"
    )
    return top_n_per_group(nested, ["doc_id"], sort_keys, 1, "place").select(
        "doc_id", *other_cols
    )
