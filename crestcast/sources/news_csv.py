"""News CSV files: a header, then index, headline, URL, publisher, time and ticker as strings."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.session import get_shuffle_partitions
from crestcast.sources import csv_lines
from crestcast.sources.csv_lines import CSV_OPTIONS, Paths
from crestcast.sources.tables import NEWS_FIELDS, NEWS_SCHEMA

_FEED_PARTITION_PATTERN = r"(?s)\A(?:.*?/)??feed=([^/]*)/"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_feeds(spark: SparkSession, paths: Paths, multiline: bool = False) -> DataFrame:
    """Read complete news feeds, mapping CSV columns to the six fields by position.

    An empty field is null, and `""` is an empty string. With `multiline`, quoted fields may contain
    line breaks, as in the output of `write_feeds`, but files cannot be split across tasks.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        paths,
        schema=NEWS_SCHEMA,
        header=True,
        # The default also reads `""` as null, so use a random sentinel that no file will contain.
        nullValue=uuid.uuid4().hex,
        multiLine=multiline,
        recursiveFileLookup=True,
    )


def write_feeds(feeds: Mapping[str, DataFrame], output_dir: str) -> str:
    """Export each feed losslessly as CSV files in a new subdirectory, and return `output_dir`."""
    for name, feed_df in feeds.items():
        feed_df.select(*NEWS_FIELDS).write.options(**CSV_OPTIONS).csv(
            f"{output_dir}/{name}", header=True
        )
    return output_dir


def read_news_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse each line of the news files into six fields and a `malformed` flag."""
    return csv_lines.split_fields(csv_lines.read_lines(spark.read, paths), NEWS_FIELDS)


def read_news_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all lines of the news files in a landing directory, including malformed ones.

    The `feed` column comes from a partition directory such as `feed=analyst`, and `file_path` is
    relative to that directory. Each row also has the six fields, the raw `line` and a
    `malformed` flag, which is set when the line does not have exactly six fields.
    """
    return _parse_news_lines(csv_lines.read_lines(spark.read, landing_dir), landing_dir)


def stream_news_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory as a stream, producing the same rows as `read_news_files`.

    Every micro-batch lists the directory again, by default with one task per subdirectory or file,
    whose result overhead far exceeds the listing itself. If the session does not configure listing
    parallelism, this function therefore sets it to the number of shuffle partitions.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return _parse_news_lines(csv_lines.read_lines(reader, landing_dir), landing_dir)


def unpack_news_files(files_df: DataFrame, output_dir: str) -> str:
    """Write archived files (`file_path`, `feed`, `csv_text`) in the landing directory layout."""
    path = F.format_string("feed=%s/%s", F.url_encode("feed"), "file_path")
    return csv_lines.unpack(files_df.withColumn("file_path", path), output_dir)


def _parse_news_lines(lines_df: DataFrame, landing_dir: str) -> DataFrame:
    feed_lines_df = csv_lines.relativize_file_paths(lines_df, landing_dir).select(
        F.regexp_replace("file_path", _FEED_PARTITION_PATTERN, "").alias("file_path"),
        F.url_decode(F.regexp_extract("file_path", _FEED_PARTITION_PATTERN, 1)).alias(
            "feed"
        ),
        "line",
    )
    return csv_lines.split_fields(feed_lines_df, NEWS_FIELDS)
