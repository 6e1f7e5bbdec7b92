"""Incrementally updated tables, stored as versioned Parquet directories.

Each write goes to a new directory and becomes visible only once Spark marks it complete. An
interrupted job therefore leaves the table unchanged, and the cost of a commit scales with the
changed rows, not the table size. Files are never overwritten or deleted. Concurrent writers are
not supported.

    00000001-snapshot/_layout.json          schema and bucket count
    00000001-snapshot/rows/_bucket=3/       full snapshot
    00000002-changes-batch7/rows/           a single tagged commit
    00000005-since2-batch9/rows/            merged commits from version 2 onward
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestcast.operators.joins import make_value_filter
from crestcast.session import get_shuffle_partitions
from crestcast.sources import filesystem
from crestcast.sources.parquet import create_table, is_complete
from crestcast.sources.tables import create_small_df

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(snapshot|changes|since(\d+))(?:-(.*))?")
_CHANGE_FIELDS = StructType().add("_deleted", "boolean").add("_version", "integer")
# Maximum number of lookup values to push down as an IN filter, which lets the scan skip pages.
_MAX_NAMED_VALUES = 100


class _Version(NamedTuple):
    """A directory covering versions `since` through `number`. For a snapshot, `since` is 0."""

    number: int
    since: int
    tag: str
    path: str


class _Layout(NamedTuple):
    schema: StructType
    buckets: int


class VersionedTable:
    """A merge-on-read table made up of the latest snapshot and the change sets written after it.

    With a `key`, changes upsert or delete rows by key; without one, the table is append-only.
    Rows are bucketed by the first column of `order` (which defaults to the key) and sorted by all
    of its columns, so that `read_for` can skip most unrelated data.

    Once there are `compact_after` change sets, the newest are merged, or all are compacted into a
    new snapshot if they total at least the current snapshot's size. This bounds read amplification
    to that many change sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        compact_after: int = 8,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_after = compact_after
        self.order = list(order or key)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        versions = self._current()
        return self._rows(versions, self._layout(versions))

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows that match `lookup_df` on the first `order` column, such as the ticker.

        Only matching buckets are listed and scanned. `lookup_df` is also evaluated here, so it
        should already be materialized.
        """
        versions = self._current()
        bucket_col = self.order[0]
        layout = self._layout(versions)
        values_df = lookup_df.select(bucket_col).distinct()
        lookup_rows = values_df.select(bucket_col, self._bucket(layout)).take(
            _MAX_NAMED_VALUES + 1
        )
        if len(lookup_rows) <= _MAX_NAMED_VALUES:
            df = self._rows(versions, layout, {bucket for _, bucket in lookup_rows})
            return df.filter(
                F.col(bucket_col).isin([value for value, _ in lookup_rows])
            )
        buckets = {
            row[0]
            for row in lookup_df.select(self._bucket(layout)).distinct().collect()
        }
        df = self._rows(versions, layout, buckets)
        return make_value_filter(values_df, bucket_col)(df).select(*df.columns)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table contents with a new snapshot, using one bucket per shuffle partition."""
        layout = _Layout(df.schema.toNullable(), get_shuffle_partitions(self.spark))
        path = self._path(self._next_number(), "snapshot", tag)
        metadata = json.dumps(
            {"schema": layout.schema.jsonValue(), "buckets": layout.buckets}
        )
        filesystem.create_file(self.spark, f"{path}/_layout.json", metadata.encode())
        self._write(df, path, layout)

    def commit(
        self, df: DataFrame, deleted: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Atomically upsert `df` (or append it if there is no key) and delete the `deleted` keys.

        Keys must be unique within a commit. A commit with the same `tag` as the latest one is
        skipped, which makes micro-batch replays idempotent.
        """
        versions = self._current()
        if not versions:
            self.replace(df, tag)
        elif not tag or tag != versions[-1].tag:
            changes_df = df.withColumn("_deleted", F.lit(False))
            if deleted is not None:
                tombstones_df = deleted.select(*self.key, F.lit(True).alias("_deleted"))
                changes_df = changes_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            number = self._next_number()
            versioned_df = changes_df.withColumn("_version", F.lit(number))
            self._write(
                versioned_df, self._path(number, "changes", tag), self._layout(versions)
            )
            if len(versions) >= self.compact_after:
                self._merge_changes()

    def compact(self) -> None:
        """Rewrite the current table as a new snapshot to make reads cheaper."""
        self.replace(self.read(), self._current()[-1].tag)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention job may delete."""
        current = self._current()
        earlier = [
            v for v in self._versions() if current and v.number < current[-1].number
        ]
        return [version.path for version in earlier if version not in current]

    def _merge_changes(self) -> None:
        """Run size-tiered compaction on the change sets.

        Starting from the newest, include each older set while it is at most twice the size of those
        already selected. Each row is rewritten about once per doubling of the total change size.
        """
        versions = self._current()
        snapshot_size, *sizes = (
            filesystem.get_size_bytes(self.spark, v.path) for v in versions
        )
        if sum(sizes) >= snapshot_size:
            self.compact()
        elif len(sizes) > 1:
            num_sets = 2
            while num_sets < len(sizes) and sizes[-num_sets - 1] <= 2 * sum(
                sizes[-num_sets:]
            ):
                num_sets += 1
            layout = self._layout(versions)
            to_merge = versions[-num_sets:]
            path = self._path(
                self._next_number(), f"since{to_merge[0].since}", to_merge[-1].tag
            )
            self._write(self._newest(self._changes(to_merge, layout)), path, layout)

    def _write(self, df: DataFrame, path: str, layout: _Layout) -> None:
        bucketed_df = df.withColumn("_bucket", self._bucket(layout))
        if self.order:
            # Unlike repartition, rebalance splits buckets that are skewed by a hot key.
            rebalanced_df = bucketed_df.hint("rebalance", "_bucket")
            bucketed_df = rebalanced_df.sortWithinPartitions("_bucket", *self.order)
        create_table(bucketed_df, f"{path}/rows", ["_bucket"])

    def _bucket(self, layout: _Layout) -> Column:
        hashed = F.xxhash64(self.order[0]) if self.order else F.lit(0)
        return F.pmod(hashed, F.lit(layout.buckets)).cast("int")

    def _rows(
        self, versions: list[_Version], layout: _Layout, buckets: set[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(versions[0], layout.schema, buckets)
        if len(versions) == 1:
            return base_df
        changes_df = self._changes(versions[1:], layout, buckets)
        unchanged_df = (
            base_df.join(changes_df, self.key, "left_anti") if self.key else base_df
        )
        upserts_df = (
            self._newest(changes_df).filter("NOT _deleted").select(*base_df.columns)
        )
        return upserts_df.unionByName(unchanged_df)

    def _changes(
        self, versions: list[_Version], layout: _Layout, buckets: set[int] | None = None
    ) -> DataFrame:
        schema = StructType([*layout.schema, *_CHANGE_FIELDS])
        return reduce(
            DataFrame.union, (self._scan(v, schema, buckets) for v in versions)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if not self.key:
            return changes_df
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return changes_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _scan(
        self, version: _Version, schema: StructType, buckets: set[int] | None
    ) -> DataFrame:
        root = f"{version.path}/rows"
        reader = self.spark.read.schema(StructType([*schema]).add("_bucket", "integer"))
        if buckets is None:
            return reader.parquet(root).drop("_bucket")
        names = {f"_bucket={b}" for b in buckets} & set(
            filesystem.list_names(self.spark, root)
        )
        if not names:
            return create_small_df(self.spark, [], schema.toDDL())
        df = reader.option("basePath", root).parquet(
            *(f"{root}/{name}" for name in sorted(names))
        )
        return df.filter(f"_bucket IN ({', '.join(map(str, sorted(buckets)))})").drop(
            "_bucket"
        )

    def _layout(self, versions: list[_Version]) -> _Layout:
        if not versions:
            raise FileNotFoundError(f"no complete version of a table in {self.folder}")
        metadata = json.loads(
            filesystem.read_file(self.spark, f"{versions[0].path}/_layout.json")
        )
        return _Layout(StructType.fromJson(metadata["schema"]), metadata["buckets"])

    def _current(self) -> list[_Version]:
        """Return the latest committed snapshot and later committed change sets, oldest first."""
        current: list[_Version] = []
        for version in reversed(self._versions()):
            is_superseded = current and version.number >= current[0].since
            if not is_superseded and is_complete(self.spark, f"{version.path}/rows"):
                current.insert(0, version)
        if current and current[0].since:
            raise FileNotFoundError(
                f"{self.folder} holds changes, but their snapshot is gone"
            )
        return current

    def _versions(self) -> list[_Version]:
        versions = []
        for name in filesystem.list_names(self.spark, self.folder):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                number, kind, since, tag = match.groups()
                since = 0 if kind == "snapshot" else int(since or number)
                versions.append(
                    _Version(int(number), since, tag or "", f"{self.folder}/{name}")
                )
        return sorted(versions)

    def _next_number(self) -> int:
        return max((version.number for version in self._versions()), default=0) + 1

    def _path(self, number: int, kind: str, tag: str) -> str:
        return f"{self.folder}/{number:08d}-{kind}" + (f"-{tag}" if tag else "")
