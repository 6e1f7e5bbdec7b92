"""Spark session helpers. Every job also runs on a caller-provided session, in any time zone."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single sample-building plan generates about enough classes to fill the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_CONF = {
    # Streams keep state for every ticker and day, which may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOCAL_CONF = {
    # Shuffled rows are narrow, so even partitions under a megabyte justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local session with `cores` cores, or use the `spark-submit` master if omitted."""
    if cores is None:
        deployment_conf = _CLUSTER_CONF
    else:
        parallelism_conf = {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
        }
        deployment_conf = _LOCAL_CONF | parallelism_conf
    conf = _COMMON_CONF | deployment_conf | (settings or {})
    return SparkSession.builder.appName("crestcast").config(map=conf).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them.

    Use this count when a post-shuffle stage is compute-heavy relative to its input size. If not
    configured, it defaults to one partition per core, and at least Spark's default on a cluster.
    """
    sc = spark.sparkContext
    default_partitions = max(
        sc.defaultParallelism, 1 if sc.master.startswith("local") else 200
    )
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(
        initial_partitions
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or default_partitions
    )
