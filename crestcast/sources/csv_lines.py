"""Line-based CSV parsing, so a malformed line can be quarantined without affecting other rows.

The dialect follows RFC 4180: fields are comma-separated, double-quoted fields may contain commas,
quotes are escaped by doubling, and a backslash is a literal character.
"""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crestcast.functions.arrays import evaluate_once
from crestcast.sources import filesystem
from crestcast.sources.parquet import write_table
from crestcast.sources.text_files import source_file_path, write_text_files

Paths = str | list[str]

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(reader: DataFrameReader | DataStreamReader, paths: Paths) -> DataFrame:
    """Return `file_path` and `line` for every non-header line of the files under `paths`.

    All files are read in a single scan, and large files are split across tasks. The first line
    is treated as the header even if it is empty. Other empty lines are skipped, and the
    remaining lines are returned verbatim.
    """
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    is_first_split = F.col("_metadata.file_block_start") == 0
    lines_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        source_file_path().alias("file_path"),
        line_without_cr.alias("line"),
        F.when(is_first_split, F.xxhash64("_metadata.file_path"))
        .otherwise(0)
        .alias("start_of"),
    )
    return lines_df.mapInArrow(_skip_headers, "file_path string, line string")


def split_fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each `line` into string columns by position.

    Empty and missing fields become null, and extra fields are dropped. `malformed` flags lines
    with an unexpected number of fields.
    """
    schema = ", ".join(f"{name} string" for name in [*field_names, "damaged"])
    fields = F.from_csv(
        "line", schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    )
    return lines_df.select("*", evaluate_once(fields).alias("fields")).select(
        *lines_df.columns,
        *(f"fields.{name}" for name in field_names),
        F.col("fields.damaged").isNotNull().alias("malformed"),
    )


def relativize_file_paths(df: DataFrame, base_dir: str) -> DataFrame:
    """Make each `file_path` relative to `base_dir`."""
    base_path = unquote(urlsplit(filesystem.to_uri(df.sparkSession, base_dir)).path)
    absolute_path = F.regexp_replace("file_path", r"\A[^:]+:(//[^/]*)?", "")
    return df.withColumn(
        "file_path", F.substr(absolute_path, F.lit(len(base_path) + 2))
    )


def quarantine_malformed(df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Copy malformed lines and their paths to a quarantine table; return all rows minus `line`."""
    write_table(df.filter("malformed").select("file_path", "line"), quarantine_dir)
    return df.drop("line")


def unpack(files_df: DataFrame, output_dir: str) -> str:
    """Write each archived `csv_text` to its `file_path` in a new directory; return `output_dir`."""
    return write_text_files(
        files_df.select("file_path", F.col("csv_text").alias("text")), output_dir
    )


def _skip_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop empty lines and the first line of each file's first split, as marked by `start_of`.

    This relies on each task reading its lines in order, which column expressions cannot exploit.
    """
    previous_hash = 0
    for batch in filter(len, batches):
        file_hashes = batch["start_of"].to_numpy()
        is_header = (file_hashes != 0) & (
            np.diff(file_hashes, prepend=previous_hash) != 0
        )
        previous_hash = file_hashes[-1]
        is_data_line = ~is_header & (pc.binary_length(batch["line"]).to_numpy() > 0)
        yield batch.drop_columns(["start_of"]).filter(is_data_line)
