"""Merge-on-read upserts on plain Parquet: an append-only write log and a view of the latest write per key.

Write cost depends on batch size, not table size. Writes are ranked by ordering columns rather than arrival time,
so a batch can be replayed, retried after a partial write or applied out of order without changing the result.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeworks.functions.times import (
    HOUR,
    floor_to,
    to_naive_utc,
    now_millis,
    timestamp_literal,
    to_millis,
)
from tapeworks.plans.latest import latest_per_key
from tapeworks.plans.sizing import bounded_tasks, estimate_sort_partitions
from tapeworks.plans.spans import TimeSpans
from tapeworks.sources import files

_FILE_TIME_SPAN = 6 * HOUR


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableRef:
    """A table's storage location and catalog identifier."""

    location: str
    namespace: str
    name: str
    namespace_location: str | None = None

    @property
    def identifier(self) -> str:
        return _quote_identifier(self.namespace, self.name)

    def sibling(self, suffix: str) -> Self:
        """Return a reference to a companion table, such as this table's quarantine."""
        return replace(
            self,
            location=f"{self.location.rstrip('/')}_{suffix}",
            name=f"{self.name}_{suffix}",
        )


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a keyed table.

    Attributes:
        columns: DDL for the columns exposed to readers.
        key: the primary key columns.
        time: a timestamp or date column whose UTC date partitions the table. Must be the same in all writes to a key.
        bookkeeping: DDL for the metadata columns stored with each write.
        order: the metadata columns that rank writes to the same key. The highest wins, and nulls rank lowest.
        sorted_files: whether to sort files by key, which slows writes but speeds up key lookups.
    """

    columns: str
    key: tuple[str, ...]
    time: str | None = None
    bookkeeping: str = "version bigint"
    order: tuple[str, ...] = ("version",)
    sorted_files: bool = False


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist."""
    location_clause = (
        f" LOCATION {_quote_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def cluster_by_day(
    df: DataFrame, time_col: str | None, sort_cols: Sequence[str]
) -> DataFrame:
    """Add ``day`` and cluster rows so that a write produces few files per day, each sorted by ``sort_cols``.

    Without the shuffle, every task would write a file for each day in its late-arriving data. Spark splits skewed
    time buckets, so a high-volume day is spread across tasks. Rows without a timestamp go to a default partition.
    """
    default_day = F.date_from_unix_date(F.lit(0))
    if time_col is None:
        return df.withColumn("day", default_day).hint("rebalance")
    with_day = df.withColumn(
        "day", F.coalesce(F.col(time_col).cast("date"), default_day)
    )
    clustered = with_day.withColumn(
        "_stretch", floor_to(to_millis(time_col), _FILE_TIME_SPAN)
    ).hint("rebalance", "_stretch")
    return clustered.drop("_stretch").sortWithinPartitions("day", *sort_cols)


def _is_rewrite(generation: int | Column) -> bool | Column:
    """Return whether a generation belongs to a compaction or expiry (odd) rather than to upserts (even)."""
    return generation % 2 == 1


def _parse_generation_and_day(partition: str) -> tuple[int, str]:
    generation, day = (part.split("=")[1] for part in partition.split("/"))
    return int(generation), day


def _in_days(ranges: Sequence[tuple[str, str]]) -> Column:
    return F.expr(
        " OR ".join(
            f"day BETWEEN DATE '{first}' AND DATE '{last}'" for first, last in ranges
        )
        or "false"
    )


class KeyedTable:
    """A table with one row per key.

    SQL users query the view ``namespace.name``, or ``namespace.name_by_day`` for partition pruning on ``day``.
    Writes are stored in the external table ``namespace.name_log``, partitioned by ``generation`` and ``day``.
    Compaction and expiry start a new generation and drop the superseded partitions from the catalog without
    deleting files; see ``retired_folders``. Only one compaction or expiry may run at a time, but it can run
    concurrently with any number of upserts.
    """

    def __init__(self, spark: SparkSession, ref: TableRef, layout: TableSpec):
        self.spark = spark
        self.ref = ref
        self.layout = layout
        self.location = files.qualify_path(spark, ref.location)
        self.columns = StructType.fromDDL(layout.columns).names
        self._log = _quote_identifier(ref.namespace, f"{ref.name}_log")
        self._log_ddl = f"{layout.columns}, {layout.bookkeeping}, deleted boolean"

    def create(self) -> Self:
        """Create the namespace, table and views if they do not exist, preserving any data at the location."""
        create_namespace(self.spark, self.ref.namespace, self.ref.namespace_location)
        if self.spark.catalog.tableExists(self.ref.identifier):
            self._check_location()
            self._update_catalog()
            return self
        files.create_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log} ({self._log_ddl}, generation bigint, day date) "
            f"USING parquet PARTITIONED BY (generation, day) LOCATION {_quote_literal(self.location)}"
        )
        self._update_catalog()
        if self.layout.time:
            self._create_view(self.ref.sibling("by_day"), "day")
        self._create_view(self.ref)
        return self

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df``, and delete the keys in ``delete`` that are not also in ``df``.

        If ``df`` has no ``version`` column, the ``version`` argument is used. It defaults to a new version that
        supersedes all earlier writes. Rows can also be marked as tombstones with a ``deleted`` column. Deduplicate
        the batch by key first to avoid hot keys in the log.
        """
        if delete is not None:
            tombstones = delete.withColumn("deleted", F.lit(True))
            df = df.withColumn("deleted", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        version = self.claim_version() if version is None else version
        # A rewrite that starts during the append may miss these rows, so append them again. Duplicates are harmless.
        written_generation = None
        while written_generation != (generation := self._open_generation()):
            self._append(df, version, generation)
            written_generation = generation
        self._update_catalog()

    def upsert_copies(self, df: DataFrame, version: int | None = None) -> None:
        """Deduplicate by key, then ``upsert``. Rows that share a key must have identical values."""
        self.upsert(
            df.select(*self.columns).dropDuplicates(list(self.layout.key)), version
        )

    def last_version(self) -> int:
        """Return the latest claimed version, or 0 if there is none."""
        return files.get_highest_claimed_number(
            self.spark, f"{self.location}/_versions"
        )

    def claim_version(self) -> int:
        """Claim a version higher than any previously claimed for this table, regardless of clock skew between jobs."""
        version = max(now_millis(), self.last_version() + 1)
        while not files.claim_number(self.spark, f"{self.location}/_versions", version):
            version += 1
        return version

    def read(self, scope: Column | None = None) -> DataFrame:
        """Return the current rows. ``scope`` filters the log by key, day or version before deduplication."""
        return self.last_writes(scope).select(*self.columns)

    def last_writes(self, scope: Column | None = None) -> DataFrame:
        """Like ``read``, but include the metadata columns. Days unchanged since compaction need no shuffle."""
        writes = self.writes(scope)
        compacted_ranges = self._day_ranges(settled=True) if self._rewrites() else []
        if not compacted_ranges:
            return self._resolve(writes)
        compacted = writes.filter(
            _in_days(compacted_ranges) & _is_rewrite(F.col("generation"))
        )
        if not self._day_ranges(settled=False):
            return compacted
        return compacted.union(
            self._resolve(writes.filter(~_in_days(compacted_ranges)))
        )

    def latest(self, writes: DataFrame) -> DataFrame:
        """Return the latest record per key in ``writes``, including tombstones.

        Repartition before deduplicating. A key has one write per batch, so map-side deduplication saves little and
        would make each scan task sort all its files, which expand more than 10x in memory. Larger reads get more
        partitions rather than larger ones.
        """
        # `day` is never null, but Spark only estimates a catalog table's size from its files given a partition filter.
        num_partitions = estimate_sort_partitions(
            writes.filter(F.col("day").isNotNull())
        )
        repartitioned = (
            writes.repartition(num_partitions, *self.layout.key)
            if num_partitions
            else writes.repartition(*self.layout.key)
        )
        return latest_per_key(
            repartitioned, self.layout.key, [*self.layout.order, ~F.col("deleted")]
        )

    def writes(self, scope: Column | None = None) -> DataFrame:
        """Return the write log, including superseded records."""
        self.spark.catalog.refreshTable(self._log)
        log_df = self.spark.table(self._log)
        return log_df if scope is None else log_df.filter(scope)

    def near(
        self, df: DataFrame, time_col: str | None = None, margin: int = 0
    ) -> Column:
        """Return a predicate matching all writes within ``margin`` milliseconds of a ``time_col`` value in ``df``.

        It may match a few extra writes. Incremental jobs use it to prune partitions and files outside their batch.
        """
        if self.is_unwritten():
            return F.lit(False)
        return TimeSpans.around(df, time_col or self.layout.time, margin).contain(
            self.layout.time
        )

    def is_unwritten(self) -> bool:
        """Return whether the write log is empty, without running a Spark job."""
        return not self.spark.sql(f"SHOW PARTITIONS {self._log}").take(1)

    def generations(self) -> list[int]:
        """Return the generation of each completed compaction or expiry."""
        return sorted({generation for generation, _, _ in self._rewrites()})

    def begin_rewrite(self) -> int:
        """Allocate a generation for a compaction or expiry. Subsequent upserts write to the next generation."""
        generation = max(now_millis(), self._open_generation()) | 1
        files.claim_number(self.spark, f"{self.location}/_generations", generation + 1)
        self._update_catalog()
        return generation

    def compact(
        self,
        first_day: date = date.min,
        last_day: date = date.max,
        scope: Column | None = None,
    ) -> None:
        """Rewrite the days in this range that changed since their last compaction, dropping superseded rows.

        Writes that do not match ``scope``, such as those from an incomplete batch that will be retried, are discarded.
        """
        generation = self.begin_rewrite()
        first = first_day.isoformat()
        last = last_day.isoformat()
        ranges = [
            (max(start, first), min(end, last))
            for start, end in self._day_ranges(settled=False)
        ]
        if ranges := [(start, end) for start, end in ranges if start <= end]:
            self._rewrite(ranges, F.lit(True) if scope is None else scope, generation)

    def before(self, cutoff: datetime, generation: int) -> Column:
        """Return a predicate matching the writes that an expiry in this generation removes."""
        before_cutoff = (F.col("day") <= to_naive_utc(cutoff).date()) & (
            F.col(self.layout.time) < timestamp_literal(cutoff)
        )
        return before_cutoff & (F.col("generation") < generation)

    def expire(self, cutoff: datetime, generation: int | None = None) -> None:
        """Remove rows older than the cutoff. Fully expired days are dropped without being scanned."""
        cutoff = to_naive_utc(cutoff)
        is_retained = (F.col("day") >= cutoff.date()) & (
            F.col(self.layout.time) >= timestamp_literal(cutoff)
        )
        day_range = (
            date.min.isoformat(),
            (cutoff - timedelta.resolution).date().isoformat(),
        )
        self._rewrite([day_range], is_retained, generation or self.begin_rewrite())

    def retired_folders(self) -> list[str]:
        """Return the folders superseded by compaction or expiry, which the table's owner may delete."""
        return [
            f"{self.location}/{partition}"
            for partition, is_live in self._stored().items()
            if not is_live
        ]

    def _append(self, df: DataFrame, version: int, generation: int) -> None:
        defaults = {"version": version, "deleted": False}
        input_cols = {*self.columns, *df.columns}
        columns = [
            (
                F.col(field.name)
                if field.name in input_cols
                else F.lit(defaults.get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(self._log_ddl)
        ]
        sort_cols = self.layout.key if self.layout.sorted_files else ()
        clustered = cluster_by_day(df.select(*columns), self.layout.time, sort_cols)
        with bounded_tasks(clustered):
            files.append_concurrently(
                clustered, f"{self.location}/generation={generation}", "day"
            )

    def _create_view(self, ref: TableRef, *partition_cols: str) -> None:
        """Create a view of the latest write per key. Like ``latest``, it shuffles before sorting."""
        order_by = ", ".join(f"{column} DESC" for column in self.layout.order)
        self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {ref.identifier} AS
            SELECT {", ".join([*self.columns, *partition_cols])} FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join([*reversed(self.layout.key), *partition_cols])}
                    ORDER BY {order_by}, deleted) AS place
                FROM (SELECT * FROM {self._log} DISTRIBUTE BY {", ".join(self.layout.key)}))
            WHERE place = 1 AND NOT deleted""")

    def _resolve(self, writes: DataFrame) -> DataFrame:
        return self.latest(writes).filter(~F.col("deleted"))

    def _open_generation(self) -> int:
        return files.get_highest_claimed_number(
            self.spark, f"{self.location}/_generations"
        )

    def _day_ranges(self, settled: bool) -> list[tuple[str, str]]:
        """Return the ranges of fully compacted days (one rewrite, no other writes) if ``settled``, else of the rest."""
        is_compacted: dict[str, bool] = {}
        for generation, day in map(_parse_generation_and_day, self._catalogued()):
            is_compacted[day] = day not in is_compacted and _is_rewrite(generation)
        runs = (
            list(days)
            for state, days in itertools.groupby(sorted(is_compacted), is_compacted.get)
            if state == settled
        )
        return [(days[0], days[-1]) for days in runs]

    def _rewrite(
        self, ranges: Sequence[tuple[str, str]], is_retained: Column, generation: int
    ) -> None:
        # Until the commit marker exists, the new files only duplicate existing writes, so failing at any point is safe.
        prior_writes = self.writes(
            _in_days(ranges) & is_retained & (F.col("generation") < generation)
        )
        self._append(self._resolve(prior_writes), generation, generation)
        for first_day, last_day in ranges:
            files.create_marker(
                self.spark,
                f"{self.location}/_rewrites/{generation}_{first_day}_{last_day}",
            )
        self._update_catalog()

    def _rewrites(self) -> list[tuple[int, str, str]]:
        markers = (
            name.split("_")
            for name in files.list_names(self.spark, f"{self.location}/_rewrites")
        )
        return [
            (int(generation), first_day, last_day)
            for generation, first_day, last_day in markers
        ]

    def _stored(self) -> dict[str, bool]:
        """Map each partition folder to whether it is live, meaning not superseded by a rewrite."""

        def list_subfolders(folder: str) -> list[str]:
            return [
                name
                for name in files.list_names(self.spark, f"{self.location}/{folder}")
                if "=" in name
            ]

        def is_live(generation: int, day: str) -> bool:
            return not any(
                generation < rewrite_gen and first <= day <= last
                for rewrite_gen, first, last in rewrites
            )

        rewrites = self._rewrites()
        partitions = [
            f"{generation}/{day}"
            for generation in list_subfolders("")
            for day in list_subfolders(generation)
        ]
        return {
            partition: is_live(*_parse_generation_and_day(partition))
            for partition in partitions
        }

    def _catalogued(self) -> set[str]:
        return {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self._log}").collect()
        }

    def _update_catalog(self) -> None:
        """Sync the catalog with the live partitions in storage, including those written through other catalogs."""

        def format_specs(partitions: set[str]) -> list[str]:
            return [
                "PARTITION (generation = {}, day = '{}')".format(
                    *_parse_generation_and_day(p)
                )
                for p in partitions
            ]

        registered = self._catalogued()
        live = {partition for partition, is_live in self._stored().items() if is_live}
        if live - registered:
            self.spark.sql(
                f"ALTER TABLE {self._log} ADD IF NOT EXISTS {' '.join(format_specs(live - registered))}"
            )
        if registered - live:
            self.spark.sql(
                f"ALTER TABLE {self._log} DROP IF EXISTS {', '.join(format_specs(registered - live))}"
            )
        self.spark.catalog.refreshTable(self._log)

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._log}").collect()
        catalog_location = next(
            row.data_type for row in details if row.col_name == "Location"
        )
        if files.qualify_path(self.spark, catalog_location) != self.location:
            raise ValueError(
                f"{self.ref.identifier} already exists at {catalog_location}, not at {self.location}"
            )
