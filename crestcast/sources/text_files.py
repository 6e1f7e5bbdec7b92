"""A sink for text files with meaningful paths, such as price files named after their ticker.

Spark's writers generate their own file names. On a local or mounted file system, tasks therefore
write directly to hidden temporary files and rename them on completion. On other file systems,
Spark writes each file to a partition directory `file_path=<percent-encoded path>`. In both cases a
failed or retried task leaves no partial output, and `source_file_path` recovers the logical path
on read. Paths that Hadoop could not read back use a partition directory on every file system.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.session import get_shuffle_partitions
from crestcast.sources import filesystem

_PARTITION_PREFIX = "file_path="
_STARTED = "_STARTED"
# Paths that Hadoop treats as a URI scheme, a partition, or a hidden, temporary or compressed file.
_UNSAFE_PATH_PATTERN = re.compile(
    r"[:=]|(?:\A|/)[._]|\.(?:_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z",
    re.IGNORECASE,
)


def write_text_files(
    lines_df: DataFrame, output_dir: str, header: str | None = None
) -> str:
    """Write one file per `file_path` to a new directory and return that directory.

    Each file contains the header, then the `text` of its rows, each terminated by a newline. Rows
    are sorted so that task retries write identical bytes, and streamed rather than held in memory.
    """
    spark = lines_df.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    output_uri = urlsplit(filesystem.to_uri(spark, output_dir))
    if output_uri.scheme == "file":
        filesystem.create_file(spark, f"{output_dir}/{_STARTED}")
        _write_named_files(lines_df, Path(unquote(output_uri.path)), header)
        filesystem.create_file(spark, f"{output_dir}/_SUCCESS")
    else:
        _write_partitioned_text(lines_df, output_dir, header)
    return output_dir


def source_file_path() -> Column:
    """Return a scanned row's full file path, decoding its `file_path=` partition if it has one."""
    path = _percent_decode(F.col("_metadata.file_path"))
    root, suffix = (
        F.substring_index(path, f"/{_PARTITION_PREFIX}", side) for side in (1, -1)
    )
    logical_path = F.concat_ws(
        "/", root, _percent_decode(F.substring_index(suffix, "/", 1))
    )
    is_part_file = F.col("_metadata.file_name").startswith("part-")
    in_partition_dir = is_part_file & F.substring_index(path, "/", -2).startswith(
        _PARTITION_PREFIX
    )
    return F.when(in_partition_dir, logical_path).otherwise(path)


def _write_partitioned_text(
    lines_df: DataFrame, output_dir: str, header: str | None
) -> None:
    df = lines_df.select("file_path", F.lit(True).alias("in_body"), "text")
    if header is not None:
        df = df.union(
            lines_df.select("file_path", F.lit(False), F.lit(header)).distinct()
        )
    sorted_df = _repartition_by_file(df).sortWithinPartitions(
        "file_path", "in_body", "text"
    )
    sorted_df.drop("in_body").write.partitionBy("file_path").text(output_dir)


def _write_named_files(lines_df: DataFrame, root: Path, header: str | None) -> None:
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (root / _STARTED).exists():
            raise FileNotFoundError(f"this executor does not share the folder {root}")
        for file_path, chunks in itertools.groupby(
            _iter_file_chunks(batches), key=itemgetter(0)
        ):
            texts = itertools.chain(
                [] if header is None else [header], map(itemgetter(1), chunks)
            )
            _write_atomically(_safe_join(root, file_path), texts)
        yield from ()

    columns = ["file_path", "text"]
    sorted_df = _repartition_by_file(lines_df.select(*columns)).sortWithinPartitions(
        *columns
    )
    sorted_df.mapInArrow(write_partition, "file_path string").collect()


def _repartition_by_file(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "file_path")


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield the path and joined text of consecutive rows with the same file path in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for file_path, (start, end) in zip(
            runs.values.to_pylist(), bounds, strict=True
        ):
            yield file_path, "\n".join(
                batch["text"][start:end].to_numpy(zero_copy_only=False)
            )


def _safe_join(root: Path, file_path: str) -> Path:
    if Path(file_path).is_absolute() or ".." in Path(file_path).parts:
        raise ValueError(f"{file_path!r} would lie outside the output folder")
    if _UNSAFE_PATH_PATTERN.search(file_path):
        encoded = re.sub("[%/:=._]", lambda match: f"%{ord(match[0]):02X}", file_path)
        return root / f"{_PARTITION_PREFIX}{encoded}" / "part-00000.txt"
    return root / file_path


def _write_atomically(path: Path, texts: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{uuid.uuid4().hex}")
    with temp_path.open("wb") as stream:
        for text in texts:
            stream.write(f"{text}\n".encode())
    temp_path.replace(path)


def _percent_decode(text: Column) -> Column:
    # `url_decode` turns "+" into a space, which is correct for form data but not for paths.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
