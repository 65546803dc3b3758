"""Job outputs: Parquet tables and JSON message logs whose writes can be safely retried after a failure.

Plain files do not support ``MERGE``, and overwriting them loses rows if the job fails midway, so nothing is
overwritten. Each write is a regular Spark write to a new directory ``<table>/revision=<n>/label=<text>`` and is
committed once Spark creates its ``_SUCCESS`` marker. A table supports a single writer and concurrent readers.

To keep small streaming writes from slowing down reads, every sixteen revisions of one generation are compacted into
one revision of the next. Files are never deleted.
"""

import logging
import math
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.columns import all_of, any_of
from hazeline.functions.times import (
    ISO_FORMAT,
    date_of,
    timestamp_literal,
    is_on_dates,
    utc_now,
)
from hazeline.operators.ranking import first_per_key, with_ids_above
from hazeline.operators.reuse import cached
from hazeline.sources.endpoints import write_to_endpoint, get_sink_endpoint
from hazeline.sources.folders import glob_paths, create_scratch_dir
from hazeline.sources.inputs import create_local_dataframe

logger = logging.getLogger(__name__)

# Generated ids start far above the sources' sequential ids to avoid collisions. Each revision gets its own range.
FIRST_MINTED_ID = 4 * 10**18
_IDS_PER_REVISION = 10**12

_UNLABELLED, _SNAPSHOT = "none", "snapshot"
_MERGE_LABEL = re.compile(r"generation-(\d+)-from-(\d+)")
_REVISION_PATH = re.compile(r"(.*/revision=(\d+)/label=([^/]+))/_SUCCESS")
_FILE_OPTIONS = {
    "timestampNTZFormat": ISO_FORMAT,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# The Parquet v2 writer uses delta encoding for ids and timestamps.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd", "parquet.writer.version": "v2"}}
_REVISIONS_PER_MERGE = 16
_MAX_PUSHDOWN_PERIODS = 32


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage options of an output table.

    ``dated_by`` is the time column whose date partitions the table; it must not change for a given key. ``stamp``
    names an extra column that holds the write timestamp. A ``mutable`` table supports upserts and deletes. The
    ``json`` format produces a message log in JSON Lines, with ISO timestamps and null fields omitted. If
    ``gathered`` is set, rows are rebalanced by date before writing to reduce the number of files.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    stamp: str | None = None
    mutable: bool = False
    format: str = "parquet"
    gathered: bool = True


class Revision(NamedTuple):
    """A committed write. If ``generation`` is above 0, it supersedes earlier revisions from number ``first`` on."""

    number: int
    label: str
    path: str
    generation: int
    first: int


class RevisionList:
    """Cached listing of a table's commits. They are immutable, so after one full listing only new ones are probed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known: tuple[int, list[Revision]] | None = None

    def refreshed(self) -> tuple[int, list[Revision]]:
        """Return the highest revision number in use, committed or not, and the committed revisions, oldest first."""
        max_number, committed = self._known or (
            max(self._taken("*"), default=0),
            self._finished("*"),
        )
        while True:
            has_next = bool(self._taken(max_number + 1))
            if max_number > (committed[-1].number if committed else 0):
                committed = committed + self._finished(max_number)
            if not has_next:
                self._known = max_number, committed
                return max_number, committed
            max_number += 1

    def _taken(self, number: int | str) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self.path}/revision={number}")
        ]

    def _finished(self, number: int | str) -> list[Revision]:
        return sorted(
            map(
                _parse_revision,
                glob_paths(
                    self.spark, f"{self.path}/revision={number}/label=*/_SUCCESS"
                ),
            )
        )


class Table:
    """An append-only output table."""

    def __init__(self, store: "Store", spec: TableSpec):
        self.store = store
        self.spark = store.spark
        self.path = store.path(spec.name)
        self.spec = spec
        self.key = list(spec.key)
        self._fields = StructType.fromDDL(spec.columns).fields
        self.columns = [field.name for field in self._fields]
        self._list = store.revision_lists.setdefault(
            spec.name, RevisionList(self.spark, self.path)
        )

    def revisions(self) -> list[Revision]:
        """Return the committed revisions, oldest first."""
        return self._list.refreshed()[1]

    def live_revisions(self) -> list[Revision]:
        """Return the revisions that a read scans, i.e. those not superseded by a later one."""
        live = []
        for revision in reversed(self.revisions()):
            if not live or revision.number < live[-1].first:
                live.append(revision)
        return live[::-1]

    def exists(self) -> bool:
        return bool(self.revisions())

    def read(
        self, dates: Collection[date] | Column | None = None, stamped: bool = False
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        ``dates`` prunes partitions. It is a collection of dates or a predicate on ``date`` and the ``dated_by`` column.
        """
        if not isinstance(dates, Column):
            dates = F.lit(True) if dates is None else is_on_dates("date", dates)
        df = self._current(self.live_revisions(), dates)
        return df.select(*self.columns, *([self.spec.stamp] if stamped else []))

    def during(self, df: DataFrame, start: Column, end: Column) -> Column:
        """Build a predicate for :meth:`read` that covers each row of ``df`` from ``start`` to ``end`` on that date.

        The time bounds of each date are pushed down to the scan so that files outside them are skipped.
        """
        periods = (
            df.groupBy(date_of(start))
            .agg(F.min(start), F.max(end))
            .toDF("date", "first", "last")
            .dropna()
        )
        periods = periods.select(
            *[F.col(name).cast("string") for name in periods.columns]
        ).collect()
        predicate = is_on_dates("date", (day for day, _, _ in periods))
        ts = F.col(self.spec.dated_by)
        if 0 < len(periods) <= _MAX_PUSHDOWN_PERIODS and self.spec.dated_by != "date":
            predicate &= any_of(
                ts.between(*[F.lit(b).cast("timestamp_ntz") for b in bounds])
                for _, *bounds in periods
            )
        return predicate

    def stream(self) -> DataFrame:
        """Read the table as a stream. Interrupted writes and compaction can produce duplicate rows."""
        reader = self.spark.readStream.schema(self.spec.columns).options(
            **_FILE_OPTIONS
        )
        return reader.load(
            f"{self.path}/revision=*/label=*",
            self.spec.format,
            recursiveFileLookup=True,
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows atomically. ``label`` is an idempotency key: the write is skipped if it is already committed."""
        self._write(self._conform(df), label)

    def absent(self, df: DataFrame, *other_tables: "Table") -> DataFrame:
        """Anti-join ``df`` by key against this table and ``other_tables``, scanning only the time ranges it covers."""
        tables = [table for table in (self, *other_tables) if table.exists()]
        if not tables:
            return df
        time_filter = self._times_of(df)
        existing_keys = reduce(
            DataFrame.union,
            (table.read(time_filter).select(self.key) for table in tables),
        )
        return df.join(existing_keys.distinct(), self.key, "left_anti")

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys and leave existing rows unchanged. Keys must be unique in ``df``."""
        if not self.exists():
            self.append(df)
            return
        with cached(df):
            self.append(self.absent(df))

    def insert_absent_with_ids(self, df: DataFrame, label: str | None = None) -> None:
        """Like :meth:`insert_absent`, but assign each new row an ``id`` of at least ``FIRST_MINTED_ID``."""
        id_offset = FIRST_MINTED_ID + self._next_number() * _IDS_PER_REVISION
        with cached(df):
            self.append(with_ids_above(self.absent(df), self.key, id_offset), label)

    def followed(self, source: "Table") -> int:
        """Return the number of the last ``source`` revision processed into this table, or 0 if there is none."""
        prefix = _progress_label_prefix(source)
        labels = (
            revision.label
            for revision in reversed(self.revisions())
            if revision.label.startswith(prefix)
        )
        return int(next(labels, "0").removeprefix(prefix))

    def follow(
        self,
        source: "Table",
        update: Callable[[DataFrame, str], None],
        upto: float = math.inf,
    ) -> None:
        """Process ``source`` incrementally: call ``update(new_df, label)`` with the rows added since the last run.

        ``update`` must write to this table with the given label, which commits the progress together with the rows.
        Revisions after ``upto`` are left for a later call.
        """
        last_processed = self.followed(source)
        pending = [
            rev
            for rev in source.revisions()
            if last_processed < rev.number <= upto and not rev.generation
        ]
        if pending:
            update(
                source._scan(pending).select(source.columns),
                f"{_progress_label_prefix(source)}{pending[-1].number}",
            )

    def rewrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, sorted by key within each file. Old files are kept but not read."""
        self._save(self._conform(df), _SNAPSHOT)

    def compact(self) -> None:
        """Compact the current rows into a single revision, preserving their write timestamps."""
        if len(live := self.live_revisions()) > 1:
            self._save(self._current(live, F.lit(True)), _SNAPSHOT)

    def _next_number(self) -> int:
        """Return the next revision number. Uncommitted writes keep theirs, so no directory is written twice."""
        return self._list.refreshed()[0] + 1

    def _stored_columns(self) -> str:
        timestamp_ddl = [f"{self.spec.stamp} timestamp_ntz"] if self.spec.stamp else []
        partition_ddl = (
            ["date date"] if self.spec.dated_by and "date" not in self.columns else []
        )
        return ", ".join(
            [
                self.spec.columns,
                *timestamp_ddl,
                *partition_ddl,
                "revision bigint",
                "label string",
            ]
        )

    def _scan(self, revisions: Sequence[Revision]) -> DataFrame:
        if not revisions:
            return create_local_dataframe(self.spark, [], self._stored_columns())
        reader = self.spark.read.schema(self._stored_columns()).options(
            basePath=self.path, **_FILE_OPTIONS
        )
        return reader.load([revision.path for revision in revisions], self.spec.format)

    def _newest(self, revisions: Sequence[Revision], predicate: Column) -> DataFrame:
        """Return the merged contents of consecutive revisions, filtered by ``predicate``."""
        return self._scan(revisions).where(predicate)

    def _current(self, revisions: Sequence[Revision], predicate: Column) -> DataFrame:
        return self._newest(revisions, predicate)

    def _times_of(self, df: DataFrame) -> Column | None:
        return (
            self.during(df, *[F.col(self.spec.dated_by)] * 2)
            if self.spec.dated_by
            else None
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        audit_cols = (
            {self.spec.stamp: timestamp_literal(utc_now())} if self.spec.stamp else {}
        )
        casts = [
            f"cast(`{field.name}` as {field.dataType.simpleString()}) `{field.name}`"
            for field in self._fields
        ]
        return df.selectExpr(*casts).withColumns(audit_cols)

    def _write(self, df: DataFrame, label: str | None) -> None:
        if label is None or all(
            revision.label != label for revision in self.revisions()
        ):
            self._save(df, label or _UNLABELLED)
        else:
            logger.info("%s has the write %s already.", self.path, label)
        self._merge_small_revisions()
        if sink := get_sink_endpoint(self.spark, self.spec.name):
            self._forward(sink)

    def _merge_small_revisions(self) -> None:
        """Compact recent revisions by generation. The base revision holds most of the rows and is not rewritten."""
        while (
            len(recent := self.live_revisions()[1:][-_REVISIONS_PER_MERGE:])
            == _REVISIONS_PER_MERGE
        ):
            if recent[0].generation > recent[-1].generation:
                break
            self._save(
                self._newest(recent, F.lit(True)),
                f"generation-{recent[-1].generation + 1}-from-{recent[0].first}",
            )

    def _forward(self, sink: str) -> None:
        """Send undelivered rows to ``sink``. Delivery is at-least-once: one write may be resent after a failure."""
        delivery_log = self.store[
            TableSpec(f"{self.spec.name}_sent", "rows bigint", stamp="sent_at")
        ]

        def deliver(new_df: DataFrame, label: str) -> None:
            write_to_endpoint(new_df, sink)
            delivery_log.append(new_df.agg(F.count("*").alias("rows")), label)

        delivery_log.follow(self, deliver)

    def _save(self, df: DataFrame, label: str) -> None:
        df = df.drop("revision", "label")
        path = f"{self.path}/revision={self._next_number()}/label={label}"
        partition_cols = ["date"] if self.spec.dated_by else []
        if partition_cols:
            df = df.withColumn("date", date_of(self.spec.dated_by))
            df = df.hint("rebalance", "date") if self.spec.gathered else df
        if label == _SNAPSHOT and self.key:
            df = df.sortWithinPartitions(*partition_cols, *self.key)
        options = _FILE_OPTIONS | _FORMAT_OPTIONS.get(self.spec.format, {})
        df.write.save(path, self.spec.format, partitionBy=partition_cols, **options)
        logger.info("Wrote %s.", path)


class MutableTable(Table):
    """A merge-on-read output table that returns the latest revision of each key."""

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically insert or replace rows by key. Keys must be unique in ``df``."""
        self.append(df, label)

    def upsert_changed(self, df: DataFrame, label: str | None = None) -> None:
        """Like :meth:`upsert`, but skip unchanged rows so that they keep their write timestamp."""
        if not self.exists():
            self.upsert(df, label)
            return
        with cached(df):
            self.upsert(self._differing(df, self.read(self._times_of(df))), label)

    def replace(
        self, stale: DataFrame, fresh: DataFrame, label: str | None = None
    ) -> None:
        """Atomically replace the stored rows ``stale`` with ``fresh``, deleting stale keys missing from ``fresh``."""
        if not self.exists():
            self.upsert(fresh, label)
            return
        with cached(stale), cached(fresh):
            deleted_df = stale.join(fresh.select(self.key), self.key, "left_anti")
            tombstones = self._conform(deleted_df).withColumn("withdrawn", F.lit(True))
            self._write(
                self._conform(self._differing(fresh, stale)).unionByName(tombstones),
                label,
            )

    def _differing(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.columns if name not in self.key]
        stored_df = stored_df.select(*self.key, F.struct(*value_cols).alias("_stored"))
        is_unchanged = all_of(
            F.col(name).eqNullSafe(F.col(f"_stored.{name}")) for name in value_cols
        )
        return df.join(stored_df, self.key, "left").where(
            F.col("_stored").isNull() | ~is_unchanged
        )

    def _stored_columns(self) -> str:
        return f"{super()._stored_columns()}, withdrawn boolean"

    def _newest(self, revisions: Sequence[Revision], predicate: Column) -> DataFrame:
        return first_per_key(
            super()._newest(revisions, predicate), self.key, [F.desc("revision")]
        )

    def _current(self, revisions: Sequence[Revision], predicate: Column) -> DataFrame:
        df = self._scan(revisions[:1]).where(predicate)
        if deltas := revisions[1:]:
            # The base revision holds most of the rows, so only the later deltas are ranked for deduplication.
            unchanged_df = df.join(
                self._scan(deltas).where(predicate).select(self.key),
                self.key,
                "left_anti",
            )
            df = unchanged_df.unionByName(self._newest(deltas, predicate))
        return df.where(~F.col("withdrawn"))

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(df).withColumn("withdrawn", F.lit(False))


class Store:
    """Root directory of a deployment's outputs. Defaults to a scratch directory scoped to the application."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = root_dir or create_scratch_dir(spark)
        self.revision_lists: dict[str, RevisionList] = {}

    def __getitem__(self, spec: TableSpec) -> Table | MutableTable:
        return (MutableTable if spec.mutable else Table)(self, spec)

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])


def _progress_label_prefix(source: Table) -> str:
    return f"{source.spec.name}-upto-"


def _parse_revision(marker: str) -> Revision:
    path, number, label = _REVISION_PATH.fullmatch(marker).groups()
    if merge_match := _MERGE_LABEL.fullmatch(label):
        return Revision(int(number), label, path, *map(int, merge_match.groups()))
    return Revision(
        int(number), label, path, *((1, 0) if label == _SNAPSHOT else (0, int(number)))
    )
