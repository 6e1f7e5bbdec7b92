"""Replay stored tables through a streaming job in several batches, as in a backfill.

The job stops after processing the available data and restarts for the next batch, so each batch
holds a fraction of the table and every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crestcast.functions.draws import hash_randint
from crestcast.settings import SEED
from crestcast.sources.parquet import create_table
from crestcast.sources.workspace import new_scratch_path

NUM_BATCHES = 3


def in_parts(rows: DataFrame, count: int = NUM_BATCHES) -> list[DataFrame]:
    """Split the rows into `count` pseudorandom batches by hash."""
    batch_index = hash_randint(count, "delivery", SEED, *rows.columns)
    return [rows.filter(batch_index == i) for i in range(count)]


def split_by_time(
    rows: DataFrame, date_col: str, count: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split the rows into `count` batches covering equal ranges of `date_col`."""
    epoch_day = F.unix_date(date_col)
    min_day, max_day = (
        bound or 0 for bound in rows.agg(F.min(epoch_day), F.max(epoch_day)).first()
    )
    batch_index = F.floor((epoch_day - min_day) * count / (max_day - min_day + 1))
    return [rows.filter(batch_index == i) for i in range(count)]


def replay(job: Callable[..., StreamingQuery], *tables: Sequence[DataFrame]) -> None:
    """Write the next batch of every table and run the job to completion, until no batches remain.

    The job receives one stream per table.
    """
    spark = tables[0][0].sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in tables]
    for batch_index, batches in enumerate(zip(*tables, strict=True)):
        streams = []
        for input_dir, batch_df in zip(input_dirs, batches, strict=True):
            create_table(batch_df, f"{input_dir}/delivery-{batch_index:04d}")
            reader = spark.readStream.schema(batch_df.schema)
            streams.append(reader.parquet(input_dir, recursiveFileLookup=True))
        job(*streams).awaitTermination()
