"""A Parquet table partitioned by UTC day, published through a commit log.

Plain Parquet has no atomic replace: an overwrite deletes the old files before
the new ones exist, and a dynamic partition overwrite leaves a stale copy of a
row whose day changed.  This table keeps every load's files in its own folder
and publishes a version only after all of its files are written:

    <root>/data/<attempt>/<day>=YYYY-MM-DD/part-*.parquet   files of one load attempt
    <root>/_manifest/   (version, attempt, day, data_attempt): which folder holds each day
    <root>/_commits/    (version, attempt, schema_json): one row per published version

A reader takes the newest commit and reads, for each day, the folder the
manifest names.  Until a load appends its commit row, readers keep seeing the
previous version whole; a load stopped part-way leaves only unreferenced files.
Days a load does not touch are shared with the previous version, so an
incremental load rewrites only the days it changes.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salesmart.functions.calendar import utc_date

MANIFEST = StructType(
    [
        StructField("version", LongType()),
        StructField("attempt", StringType()),
        StructField("day", DateType()),
        StructField("data_attempt", StringType()),
    ]
)

COMMITS = StructType(
    [
        StructField("version", LongType()),
        StructField("attempt", StringType()),
        StructField("schema_json", StringType()),
        StructField("committed_at", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Snapshot:
    """One published version of the table."""

    version: int
    attempt: str
    schema: StructType
    days: dict[dt.date | None, str]


def day_filter(col: Column, days: list[dt.date | None]) -> Column:
    """Predicate selecting the given partition days, the NULL day included when listed."""
    known = sorted(d for d in days if d is not None)
    cond = col.isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | col.isNull()
    return cond


class DayPartitionedTable:
    """Versioned table of rows partitioned by the UTC day of a timestamp column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ts_col: str = "order_timestamp",
        day_col: str = "order_date",
        cluster_by: tuple[str, ...] = ("currency_key", "product_key"),
        tiebreak: tuple[str, ...] = ("fact_pk",),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ts_col = ts_col
        self.day_col = day_col
        self.cluster_by = cluster_by
        self.tiebreak = tiebreak
        # The version this object last read or published; tables have one writer.
        self._known: Snapshot | None = None

    # metadata -----------------------------------------------------------------

    def _read_meta(self, name: str, schema: StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def snapshot(self, refresh: bool = False) -> Snapshot | None:
        """The newest published version, or None when nothing was published.

        The version is remembered after it is first read or after this object
        publishes one; `refresh` reads the commit log again.
        """
        if self._known is not None and not refresh:
            return self._known
        commits = self._read_meta("_commits", COMMITS)
        if commits is None:
            return None
        latest = commits.orderBy(F.col("version").desc()).limit(1).collect()
        if not latest:
            return None
        row = latest[0]
        manifest = self._read_meta("_manifest", MANIFEST)
        days: dict[dt.date | None, str] = {}
        if manifest is not None:
            entries = manifest.where(
                (F.col("version") == row.version) & (F.col("attempt") == row.attempt)
            ).select("day", "data_attempt")
            days = {r.day: r.data_attempt for r in entries.collect()}
        schema = StructType.fromJson(json.loads(row.schema_json))
        self._known = Snapshot(row.version, row.attempt, schema, days)
        return self._known

    def published(self) -> DataFrame | None:
        """`version` and `attempt` of every published version, or None without one."""
        commits = self._read_meta("_commits", COMMITS)
        return None if commits is None else commits.select("version", "attempt")

    def exists(self) -> bool:
        return self.snapshot() is not None

    def interrupted(self) -> list[tuple[int, str]]:
        """Load attempts that wrote a manifest but never committed it."""
        manifest = self._read_meta("_manifest", MANIFEST)
        if manifest is None:
            return []
        started = manifest.select("version", "attempt").distinct()
        commits = self._read_meta("_commits", COMMITS)
        if commits is not None:
            started = started.join(commits.select("version", "attempt"), ["version", "attempt"], "left_anti")
        return [(r.version, r.attempt) for r in started.collect()]

    def pending(self) -> Snapshot | None:
        """A fully written but unpublished version that directly follows the published one.

        Its manifest is written only after all of its files, so publishing it
        finishes the interrupted load exactly as it would have ended.
        """
        current = self.snapshot()
        version = (current.version if current else 0) + 1
        manifest = self._read_meta("_manifest", MANIFEST)
        if manifest is None:
            return None
        entries = manifest.where(F.col("version") == version)
        commits = self._read_meta("_commits", COMMITS)
        if commits is not None:
            entries = entries.join(commits.select("version", "attempt"), ["version", "attempt"], "left_anti")
        rows = entries.collect()
        if not rows:
            return None
        attempt = sorted({r.attempt for r in rows})[-1]
        days = {r.day: r.data_attempt for r in rows if r.attempt == attempt}
        files = self.spark.read.parquet(f"{self.root}/data/{attempt}")
        schema = StructType([f for f in files.schema.fields if f.name != self.day_col])
        return Snapshot(version, attempt, schema, days)

    # reading ------------------------------------------------------------------

    def _stored_schema(self, schema: StructType) -> StructType:
        return StructType(list(schema.fields) + [StructField(self.day_col, DateType())])

    def read(self, days: list[dt.date | None] | None = None, snapshot: Snapshot | None = None) -> DataFrame:
        """Rows of the published version, optionally only those of some days.

        Only the folders and partitions of the selected days are listed and
        scanned.  Columns the version's schema has but older files lack read as
        NULL; columns the files have but the schema dropped are not read.
        """
        snap = snapshot or self.snapshot()
        if snap is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        stored = self._stored_schema(snap.schema)
        wanted = set(snap.days) if days is None else set(days) & set(snap.days)
        by_attempt: dict[str, list] = defaultdict(list)
        for d in wanted:
            by_attempt[snap.days[d]].append(d)
        frames = [
            self.spark.read.schema(stored)
            .parquet(f"{self.root}/data/{attempt}")
            .where(day_filter(F.col(self.day_col), ds))
            for attempt, ds in sorted(by_attempt.items())
        ]
        if not frames:
            return self.spark.createDataFrame([], stored)
        return reduce(DataFrame.unionByName, frames)

    # writing ------------------------------------------------------------------

    def _write_attempt(self, df: DataFrame, attempt: str, cached: bool = False) -> list[dt.date | None]:
        """Write rows under a new attempt folder, clustered within each day; return the days written."""
        path = f"{self.root}/data/{attempt}"
        order = [self.day_col, *self.cluster_by]
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Range partitioning samples its input before the write reads it again;
        # keeping the input for the two passes computes it once.
        rows = df.withColumn(self.day_col, utc_date(self.ts_col))
        if not cached:
            rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (
                rows.repartitionByRange(partitions, *order, *self.tiebreak)
                .sortWithinPartitions(*order)
                .write.mode("errorifexists")
                .partitionBy(self.day_col)
                .parquet(path, compression="zstd")
            )
        finally:
            if not cached:
                rows.unpersist()
        stored = self._stored_schema(StructType([f for f in df.schema.fields if f.name != self.day_col]))
        try:
            written = self.spark.read.schema(stored).parquet(path).select(self.day_col).distinct().collect()
        except AnalysisException:
            return []
        return [r[0] for r in written]

    def prepare(self, df: DataFrame, days: list[dt.date | None] | None, cached: bool = False) -> Snapshot:
        """Write the files and manifest of a new version without publishing it.

        The new version holds exactly the rows of `df` on the given days and the
        previous version's files on every other day.  `df` must hold the complete
        new content of those days and no row of any other day; days listed but
        absent from `df` become empty.  With `days` None, `df` is the whole table.
        `cached` tells that `df` reads persisted rows, which need no second copy.
        """
        df = df.drop(self.day_col) if self.day_col in df.columns else df
        previous = self.snapshot()
        attempt = uuid.uuid4().hex[:16]
        version = (previous.version if previous else 0) + 1
        written = self._write_attempt(df, attempt, cached)
        if days is None or previous is None:
            day_map: dict = {}
        else:
            touched = set(days) | set(written)
            day_map = {d: a for d, a in previous.days.items() if d not in touched}
        day_map.update({d: attempt for d in written})
        if day_map:
            rows = [(version, attempt, d, a) for d, a in day_map.items()]
            self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(
                f"{self.root}/_manifest"
            )
        return Snapshot(version, attempt, df.schema, day_map)

    def prepare_changes(self, rows: DataFrame, changed: str = "changed") -> Snapshot:
        """Prepare a version from the new state of all published rows.

        The column `changed` marks rows that differ from the published ones; days
        without such a row keep their files.  The partition day of a row must
        stay the same.  `rows` is computed once for both steps.
        """
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in rows.where(changed).select(self.day_col).distinct().collect()]
            return self.prepare(rows.where(day_filter(F.col(self.day_col), days)).drop(changed), days, cached=True)
        finally:
            rows.unpersist()

    def publish(self, pending: Snapshot) -> Snapshot:
        """Make a prepared version the one readers see, in a single append."""
        commit = [(pending.version, pending.attempt, pending.schema.json(), dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(commit, COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        self._known = pending
        return pending

    def overwrite(self, df: DataFrame) -> Snapshot:
        """Publish `df` as the whole new version."""
        return self.publish(self.prepare(df, None))

    def compact(self) -> Snapshot:
        """Rewrite the published rows into one attempt folder as a new version.

        Each incremental load adds an attempt folder that later reads scan
        separately; compacting after many loads brings reads back to a single
        scan.  Earlier versions and their files are left in place.
        """
        snap = self.snapshot()
        if snap is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.overwrite(self.read(snapshot=snap).drop(self.day_col))

    def replace_days(self, df: DataFrame, days: list[dt.date | None]) -> Snapshot:
        """Publish a version in which the given days hold exactly the rows of `df`."""
        return self.publish(self.prepare(df, days))
