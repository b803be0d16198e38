"""Atomic commits across multiple Parquet tables.

Spark commits one output folder at a time, but an ingest updates five tables. Every write therefore goes to a
new folder, and a small versioned manifest, published last, lists the folders that make up each table:

    <location>/<table>/<id>/...                  plain, immutable Parquet
    <location>/_commits/<version>/manifest.json

An interrupted job leaves orphaned folders that are in no manifest and invisible to readers. Nothing is deleted or
overwritten, so a reader sees a consistent snapshot however long it runs.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    regexp_extract,
    when,
)

from blocklag.functions.clock import (
    DAY_US,
    EARLIEST,
    LATEST,
    to_utc,
    timestamp_lit,
    period_index,
    add_clamped,
)
from blocklag.runtime import run_concurrently, session_settings
from blocklag.sources.files import SharedPath
from blocklag.sources.schemas import Table

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_UNDATED = "undated"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_FILE_FOLDER_PATTERN = r"([^/]+/[0-9a-f]{32}(?:/\w+=[^/]+)*)/[^/]+$"

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. Nothing was changed; reopen the tables and retry."""


class Folder(NamedTuple):
    """A table's data folder, with its path, partition start date (if known) and compaction level (`merges`)."""

    table: str
    path: str
    period: str | None = None
    merges: int = 0
    adopted: bool = False


@dataclass(frozen=True)
class Write:
    """Rows to add to a table, and the folders they replace.

    A row that matches a condition in `diverts` is routed to the first matching table instead, in the same pass.
    """

    table: Table
    rows: DataFrame
    retires: Sequence[Folder] = ()
    merges: int = 0
    diverts: Mapping[Table, Column] = field(default_factory=dict)


# A write, or a function that builds writes. Any Spark jobs the function triggers run concurrently with other writes.
Change = Write | Callable[[], Sequence[Write]]


@dataclass(frozen=True)
class TableSet:
    """A versioned snapshot of the tables at a location. Version 0 means nothing has been committed yet.

    `marks` holds named integer markers that are committed with the data, such as a stream's last batch ID.
    """

    spark: SparkSession
    location: str
    version: int = 0
    parts: Sequence[Folder] = ()
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> TableSet:
        """Open the given version, defaulting to the latest."""
        location = location.rstrip("/")
        version = _find_latest_version(spark, location) if version is None else version
        if version == 0:
            return cls(spark, location)
        manifest = json.loads(_manifest_path(spark, location, version).read_text())
        return cls(
            spark,
            location,
            version,
            [Folder(**part) for part in manifest["parts"]],
            manifest["marks"],
        )

    def folders(
        self, table: Table, since: datetime = EARLIEST, until: datetime = LATEST
    ) -> list[Folder]:
        """List the folders of `table`, pruning partitions outside the range from `since` to `until`."""
        min_date = add_clamped(since, timedelta(days=1 - table.period_days)).date()
        max_date = to_utc(until).date()
        parts = (part for part in self.parts if part.table == table.name)
        return [
            part
            for part in parts
            if part.period is None
            or min_date <= date.fromisoformat(part.period) <= max_date
        ]

    def read(
        self, table: Table, since: datetime = EARLIEST, until: datetime = LATEST
    ) -> DataFrame:
        """Read `table`, optionally filtered to the time range from `since` to `until`, inclusive."""
        df = self.read_folders(table, self.folders(table, since, until))
        if since != EARLIEST:
            df = df.filter(col(table.dated_by) >= timestamp_lit(since))
        if until != LATEST:
            df = df.filter(col(table.dated_by) <= timestamp_lit(until))
        return df

    def read_folders(self, table: Table, folders: Iterable[Folder]) -> DataFrame:
        """Read all rows in the given folders of `table`."""
        paths = [
            part.path if part.adopted else f"{self.location}/{part.path}"
            for part in folders
        ]
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def replacing(
        self, table: Table, df: DataFrame, diverts: Mapping[Table, Column] | None = None
    ) -> Write:
        """Build a write that overwrites `table` with `df`. Rows routed by `diverts` are appended to their tables."""
        return Write(table, df, self.folders(table), diverts=diverts or {})

    def rewriting(
        self,
        table: Table,
        filter_affected: Transform,
        transform: Transform,
        since: datetime = EARLIEST,
    ) -> list[Write]:
        """Build the write, if any, that applies `transform` only to folders where `filter_affected` matches rows."""
        candidates = self.folders(table, since)
        if len(candidates) > 1:
            df = self.read_folders(table, candidates).withColumn(
                "file", col("_metadata.file_path")
            )
            matches = (
                filter_affected(df)
                .select(regexp_extract("file", _FILE_FOLDER_PATTERN, 1))
                .distinct()
                .collect()
            )
            paths = {row[0] for row in matches}
            has_external_match = bool(paths - {part.path for part in candidates})
            candidates = [
                part
                for part in candidates
                if part.path in paths or (part.adopted and has_external_match)
            ]
        if not candidates:
            return []
        compaction_level = max(part.merges for part in candidates)
        return [
            Write(
                table,
                transform(self.read_folders(table, candidates)),
                candidates,
                compaction_level,
            )
        ]

    def merging(self, table: Table, fan_in: int) -> list[Write]:
        """Build writes that compact each group of at least `fan_in` folders with the same period and compaction level.

        Compaction is tiered: a row is rewritten only each time the table grows by a factor of `fan_in`.
        """
        groups = defaultdict(list)
        for part in self.folders(table):
            # Rewriting a partitioned folder through an unpartitioned definition of its table would lose the period.
            if not part.adopted and (table.dated_by or part.period is None):
                groups[part.period, part.merges].append(part)
        return [
            Write(
                table,
                self.read_folders(table, group).hint("rebalance"),
                group,
                compaction_level + 1,
            )
            for (_, compaction_level), group in groups.items()
            if len(group) >= fan_in
        ]

    def retired_since(self, version: int) -> list[str]:
        """List the folders referenced by snapshots from `version` onward but no longer by this one.

        They can be deleted once no reader is using an older version. Adopted (external) data is never listed.
        """

        def get_managed_paths(tables: TableSet) -> set[str]:
            return {part.path for part in tables.parts if not part.adopted}

        earlier = (
            TableSet.open(self.spark, self.location, number)
            for number in range(version, self.version)
        )
        return sorted(
            f"{self.location}/{path}"
            for path in set().union(*map(get_managed_paths, earlier))
            - get_managed_paths(self)
        )

    def marked(self, name: str, value: int) -> TableSet:
        """Return a copy with a marker that the next commit will persist."""
        return replace(self, marks={**self.marks, name: value})

    def adopting(self, table: Table, path: str) -> TableSet:
        """Return a copy with the external Parquet data at `path` registered in place as part of `table`."""
        folder = Folder(
            table.name, SharedPath(self.spark, path).absolute(), adopted=True
        )
        return replace(self, parts=[*self.parts, folder])

    def emptied(self) -> TableSet:
        """Return a copy with all tables and markers dropped."""
        return replace(self, parts=(), marks={})

    def commit(self, *changes: Change, despite_appends: bool = False) -> TableSet:
        """Execute `changes` concurrently, then publish them atomically as the next version.

        Set `despite_appends` for changes that remain valid regardless of concurrent appends. On a conflict they are
        rebased onto the latest version, provided it still references all the folders they replace.
        """
        with session_settings(self.spark, _WRITE_SETTINGS):
            results = list(
                chain(
                    *run_concurrently(
                        self.spark,
                        [partial(self._carry_out, change) for change in changes],
                    )
                )
            )
        removed = {part for write, _ in results for part in write.retires}
        added = [part for _, folders in results for part in folders]
        base = self
        while True:
            retained = [part for part in base.parts if part not in removed]
            committed = replace(base, version=base.version + 1, parts=retained + added)
            if committed._publish():
                return committed
            base = TableSet.open(self.spark, self.location)
            if not (despite_appends and removed.issubset(base.parts)):
                raise ConcurrentCommitError(
                    f"another job wrote version {committed.version} of {self.location}"
                )

    def _carry_out(self, change: Change) -> Iterable[tuple[Write, list[Folder]]]:
        writes = [change] if isinstance(change, Write) else change()
        return zip(
            writes,
            run_concurrently(
                self.spark, [partial(self._write, write) for write in writes]
            ),
        )

    def _write(self, write: Write) -> list[Folder]:
        tables = [*write.diverts, write.table]
        partition_cols = {}
        if write.diverts:
            routes = (
                when(condition, table.name)
                for table, condition in write.diverts.items()
            )
            partition_cols["table"] = coalesce(*routes, lit(write.table.name))
        destination = partition_cols.get("table", lit(write.table.name))
        if periods := [
            when(destination == table.name, _period_start(table))
            for table in tables
            if table.dated_by
        ]:
            partition_cols["period"] = coalesce(*periods, lit(_UNDATED))

        columns = {
            name: sql_type
            for table in tables
            for name, sql_type in table.columns.items()
        }
        output_table = Table(
            write.table.name, {**columns, **dict.fromkeys(partition_cols, "string")}
        )
        folders = [
            Folder(
                write.table.name,
                f"{write.table.name}/{uuid.uuid4().hex}",
                merges=write.merges,
            )
        ]
        df = output_table.conform(write.rows.withColumns(partition_cols))
        df.write.partitionBy(list(partition_cols)).parquet(
            f"{self.location}/{folders[0].path}"
        )
        for partition_col in partition_cols:
            folders = [
                subfolder
                for folder in folders
                for subfolder in self._subfolders(folder, partition_col)
            ]
        return folders

    def _subfolders(self, folder: Folder, partition_col: str) -> Iterator[Folder]:
        for name in SharedPath(self.spark, f"{self.location}/{folder.path}").names():
            column, _, value = name.partition("=")
            if column == partition_col:
                is_valid = partition_col == "table" or re.fullmatch(_ISO_DATE, value)
                yield folder._replace(
                    path=f"{folder.path}/{name}",
                    **{partition_col: value if is_valid else None},
                )

    def _publish(self) -> bool:
        """Try to publish this version. A folder move never overwrites a manifest, so only one writer succeeds."""
        attempt_id = uuid.uuid4().hex
        parts = [part._asdict() for part in self.parts]
        manifest = json.dumps(
            {"attempt": attempt_id, "parts": parts, "marks": self.marks}
        )
        manifest_path = _manifest_path(self.spark, self.location, self.version)
        if not manifest_path.exists():
            staging_dir = SharedPath(
                self.spark, f"{self.location}/_commits/draft-{attempt_id}"
            )
            (staging_dir / "manifest.json").write_text(manifest)
            staging_dir.move_to(
                SharedPath(self.spark, _commit_folder(self.location, self.version))
            )
        return manifest_path.read_text() == manifest


def overwrite_tables(location: str, *writes: Write) -> TableSet:
    """Commit `writes` at `location`, overwriting their target tables and leaving other tables unchanged."""
    tables = TableSet.open(writes[0].rows.sparkSession, location)
    names = {table.name for write in writes for table in (write.table, *write.diverts)}
    return replace(
        tables, parts=[part for part in tables.parts if part.table not in names]
    ).commit(*writes)


def repartition_by_period(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows that are not time-ordered by period, so that each task writes to few table partitions."""
    return df.withColumn("period", _period_start(table)).hint("rebalance", "period")


def _period_start(table: Table) -> Column:
    days = period_index(table.dated_by, table.period_days * DAY_US) * table.period_days
    return date_from_unix_date(days.cast("int")).cast("string")


def _commit_folder(location: str, version: int) -> str:
    return f"{location}/_commits/{version:012d}"


def _manifest_path(spark: SparkSession, location: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{_commit_folder(location, version)}/manifest.json")


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so commits need not be listed."""
    low, high = 0, 1
    while _manifest_path(spark, location, high).exists():
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        if _manifest_path(spark, location, middle).exists():
            low = middle
        else:
            high = middle
    return low
