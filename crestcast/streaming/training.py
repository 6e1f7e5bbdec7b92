"""Incremental training on streaming samples, evaluating on each quarter before training on it."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crestcast.models.network import Network
from crestcast.models.shards import packed
from crestcast.models.store import load_network, save_network
from crestcast.models.training import ShardFit, Trial, train_round_with_fits
from crestcast.operators.splits import assign_shards_by_date
from crestcast.settings import DEFAULT_SCHEDULE, TrainingSchedule
from crestcast.sources import filesystem
from crestcast.sources.parquet import is_complete
from crestcast.sources.tables import create_small_df
from crestcast.sources.versioned import VersionedTable
from crestcast.streaming import runner

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = "quarter_start date, samples bigint, mse double, mae double"


class QuarterlyTrainer:
    """Runs one training round per calendar quarter on a stream of feature rows.

    Rows must arrive in quarter order, but a micro-batch may cover part of a quarter or several.
    They are buffered in a table until a later quarter begins or `finish` is called. A quarter's
    weights and error metrics are then saved in one write, which also marks it as trained. Late
    rows are excluded from training: they are stored, logged, and counted in `late_samples`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: Network,
        schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    ) -> None:
        if not schedule.steps:
            raise ValueError(
                "steps must be at least 1, as the first one measures the errors"
            )
        self.spark = spark
        self.folder = folder
        self.start = start
        self.schedule = schedule
        self._arrived = VersionedTable(spark, f"{folder}/samples")

    def follow(
        self, features_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that trains on each quarter once it is complete."""

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            quarter_start = F.trunc("end_date", "quarter")
            trained_quarters = self._learned_quarters()
            is_late = (
                quarter_start <= trained_quarters[-1]
                if trained_quarters
                else F.lit(False)
            )
            flagged_df = batch_df.withColumns(
                {"quarter_start": quarter_start, "late": is_late}
            )
            self._arrived.commit(flagged_df, tag=tag)
            if trained_quarters and (
                late_count := self._arrived.read().filter("late").count()
            ):
                log.warning(
                    "%d samples so far came after their quarter was learned", late_count
                )
            self._learn(self._waiting_quarters()[:-1])

        return runner.for_each_batch(features_df, process_batch, self.folder, every)

    def finish(self) -> None:
        """Train on all pending quarters, including the latest. Call once its data is complete."""
        self._learn(self._waiting_quarters())

    def network(self) -> Network:
        """Return the network from the last trained quarter, or the initial one if there is none."""
        quarters = self._learned_quarters()
        return (
            load_network(self.spark, self._path(quarters[-1]))
            if quarters
            else self.start
        )

    def history(self) -> DataFrame:
        """Return each trained quarter's sample count and the errors measured before training."""
        paths = [self._path(quarter) for quarter in self._learned_quarters()]
        if not paths:
            return create_small_df(self.spark, [], _HISTORY_SCHEMA)
        return self.spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)

    def late_samples(self) -> DataFrame:
        """Count the `samples` per `quarter_start` that arrived too late for training."""
        if not self._arrived.exists():
            return self.history().select("quarter_start", "samples")
        late_df = self._arrived.read().filter("late")
        return late_df.groupBy("quarter_start").agg(F.count("*").alias("samples"))

    def _learn(self, quarters: list[dt.date]) -> None:
        """Train on each quarter, packing them all in one shuffle with disjoint shard ranges."""
        if not quarters:
            return
        num_shards = self.schedule.shards
        offsets = {quarter: i * num_shards for i, quarter in enumerate(quarters)}
        offsets_df = create_small_df(
            self.spark, offsets.items(), "quarter_start date, first_shard int"
        )
        df = self._arrived.read().filter(F.col("quarter_start") >= quarters[0])
        df = assign_shards_by_date(df, num_shards).join(
            F.broadcast(offsets_df), "quarter_start"
        )
        df = df.withColumn("shard_no", F.col("first_shard") + F.col("shard_no"))
        trial = Trial(self.network(), self.schedule.learning_rate)
        with packed(df) as shards:
            for quarter, offset in offsets.items():
                quarter_shards = shards.only(range(offset, offset + num_shards))
                [trial], fits = train_round_with_fits(
                    quarter_shards, [trial], self.schedule.steps
                )
                self._store(quarter, trial.network, fits)

    def _store(self, quarter: dt.date, network: Network, fits: list[ShardFit]) -> None:
        num_samples = sum(fit.samples for fit in fits)
        save_network(
            self.spark,
            network,
            self._path(quarter),
            quarter_start=quarter,
            samples=num_samples,
            mse=sum(fit.samples * fit.mse[0] for fit in fits) / num_samples,
            mae=sum(fit.samples * fit.mae[0] for fit in fits) / num_samples,
        )

    def _waiting_quarters(self) -> list[dt.date]:
        if not self._arrived.exists():
            return []
        quarters_df = self._arrived.read().select("quarter_start")
        if trained_quarters := self._learned_quarters():
            quarters_df = quarters_df.filter(
                F.col("quarter_start") > trained_quarters[-1]
            )
        return sorted(row.quarter_start for row in quarters_df.distinct().collect())

    def _learned_quarters(self) -> list[dt.date]:
        names = filesystem.list_names(self.spark, f"{self.folder}/quarters")
        quarters = map(dt.date.fromisoformat, names)
        return [
            quarter
            for quarter in quarters
            if is_complete(self.spark, self._path(quarter))
        ]

    def _path(self, quarter: dt.date) -> str:
        return f"{self.folder}/quarters/{quarter}"
