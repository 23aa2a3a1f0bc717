"""Date-partitioned Parquet tables with a declared schema.

Files are committed only after all tasks of a write succeed, so lost executors and failed tasks
leave no partial output. Parquet offers no further transactional guarantees: a table must have one
writer at a time, and a DataFrame read before a partition was overwritten has to be read again.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sessionmill.operators.dates import collect_distinct_dates, count_rows_per_date
from sessionmill.operators.dealing import EventPartitioner
from sessionmill.operators.dedup import (
    deduplicate_events_partitioned,
    exclude_stored_keys,
)
from sessionmill.operators.events import filter_dates
from sessionmill.operators.layout import (
    PerDate,
    inspect_layout,
    date_salt,
    estimate_sort_tasks,
    with_row_index,
)
from sessionmill.sources.folders import Folder
from sessionmill.sources.notes import VersionedMetadata
from sessionmill.sources.parallel import run_in_parallel, session_setting

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NULL_MESSAGE = "Null in required column"
# Parquet's default 1 MB dictionary fills after 15,000 long ids, then falls back to plain encoding.
_DICTIONARY_BYTES_PER_TASK = 64 * 1024 * 1024
_MAX_OPEN_FILES = 64
# One task reads a whole row group, regardless of the split size.
_MAX_ROWS_PER_GROUP = 1_000_000


class RequiredColumnError(ValueError):
    """Raised when a required column contains a null. The entire write is rejected."""

    def __init__(self, column: str, path: str):
        super().__init__(f"{_NULL_MESSAGE} {column} of {path}")
        self.column = column


@dataclass
class _WriteTracker:
    """A job's file name tag and the partition dates it wrote (None if unknown)."""

    tag: str
    dates: set[dt.date | None] | None


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files, partitioned by the date column ``partition_column``.

    Files are sorted by ``sort_columns``, so that filters on these can skip row groups. A table
    with a ``catalog_name`` keeps its partitions in sync with the catalog.

    Writes match columns by name, cast their types and reject nulls in required columns. Rows are
    rebalanced by date: adaptive query execution coalesces small partitions and splits large ones by
    byte size. Passing ``sizes``, an estimate for every date written, also salts large dates. This
    mitigates skew earlier, especially for dates with many duplicates. With ``shuffle=False``, the
    input partitioning is kept. Compression is Zstandard, unless the session configures a codec.
    """

    folder: Folder
    schema: StructType
    partition_column: str
    sort_columns: tuple[str, ...] = ()
    catalog_name: str | None = None
    _watches: list[_WriteTracker] = field(
        default_factory=list, compare=False, repr=False
    )

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def create(self) -> Table:
        """Create the table if it does not exist. Existing data is never modified."""
        self.folder.create()
        if self.catalog_name and not self.spark.catalog.tableExists(self.catalog_name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({self.schema.toDDL()}) "
                f"USING parquet PARTITIONED BY ({self.partition_column}) LOCATION {{location}}",
                location=self.folder.uri,
            )
            self._update_catalog()
        return self

    def note(self, name: str) -> VersionedMetadata:
        """Return the named metadata entry, which is stored with the table but hidden from scans."""
        return VersionedMetadata(self.folder / "_notes" / name)

    def partitions(self) -> set[dt.date | None]:
        """Return the partition dates, using a single listing of the table's root folder."""
        prefix = f"{self.partition_column}="
        values = [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]
        return {
            None if text == _NULL_PARTITION else dt.date.fromisoformat(text)
            for text in values
        }

    def read(self, partitions: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        return self._scan(self._paths(partitions))

    def read_range(
        self, start: dt.date | None, end: dt.date | None = None
    ) -> DataFrame:
        """Read the partitions from ``start`` to ``end`` inclusive. None means unbounded."""
        if start is None and end is None:
            return self.read()
        start, end = start or dt.date.min, end or dt.date.max
        return self.read(
            day for day in self.partitions() - {None} if start <= day <= end
        )

    def read_event_dates(self, dates: Collection[dt.date | None]) -> DataFrame:
        """Read the events for the given dates. Assumes the table is partitioned by event date."""
        return self.read(dates)

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the table's files in the order in which they are added."""
        self.folder.create()
        reader = self.spark.readStream.schema(self._file_order_schema())
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder.path).select(*self.schema.names)

    def files(self) -> DataFrame:
        """Return one row per data file, with its partition date and its size in ``n_bytes``."""
        partition = F.regexp_extract(
            "path", rf"/{self.partition_column}=([^/]*)/[^/]*$", 1
        )
        return (
            self.spark.read.format("binaryFile")
            .load(self.create().folder.path)
            .select(
                partition.try_cast("date").alias(self.partition_column),
                F.col("length").alias("n_bytes"),
            )
        )

    def rows_added_by(self, job: Callable[[], object]) -> DataFrame:
        """Run a ``job`` that appends through this instance, and read back the rows that it added.

        Its files are identified by a file name tag, and only the partitions it wrote are listed.
        """
        tracker = _WriteTracker(secrets.token_hex(8), set())
        self._watches.append(tracker)
        try:
            job()
        finally:
            self._watches.remove(tracker)
        return self._scan(self._paths(tracker.dates), pathGlobFilter=f"*{tracker.tag}*")

    def append(
        self,
        df: DataFrame,
        sizes: PerDate | None = None,
        *,
        shuffle: bool = True,
        task_dates: int | None = None,
    ) -> None:
        """Append ``df`` without deduplicating it.

        ``task_dates`` is the maximum number of dates per write task. If it is small and there are no
        sort columns, tasks keep a file open for each date instead of sorting, which could spill.
        """
        self._write(df, sizes, "append", shuffle=shuffle, task_dates=task_dates)

    def replace_partitions(
        self, df: DataFrame, sizes: PerDate | None = None, *, shuffle: bool = True
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``, which may read from this table."""
        self._write(df, sizes, "overwrite", shuffle=shuffle)

    def replace_all(self, df: DataFrame, sizes: PerDate | None = None) -> None:
        """Overwrite the whole table with ``df``. If the write fails, existing rows are preserved."""
        if not (existing_dates := self.partitions()):
            self.append(df, sizes)
            return
        written_rows = self.rows_added_by(lambda: self.replace_partitions(df, sizes))
        self.clear(
            existing_dates - collect_distinct_dates(written_rows, self.partition_column)
        )

    def rewrite(self, dates: Collection[dt.date | None], df: DataFrame) -> None:
        """Overwrite the given partitions with their rows from ``df``, truncating those with none.

        ``df`` may read from this table, and is evaluated twice.
        """
        if not dates:
            return
        df = filter_dates(df, dates, self.partition_column)
        if sizes := count_rows_per_date(df, self.partition_column):
            self.replace_partitions(df, sizes)
        self.clear({*dates} - sizes.keys())

    def clear(self, dates: Iterable[dt.date | None]) -> None:
        """Truncate the given partitions. A dynamic overwrite with no rows would skip them."""
        if paths := self._paths(dates):
            empty_df = self._scan([]).drop(self.partition_column)
            writes = (
                partial(empty_df.write.parquet, path, mode="overwrite")
                for path in paths
            )
            run_in_parallel(self.spark, *writes)
            self._update_catalog()

    def copy_in(self, source: DataFrame) -> None:
        """Append rows read directly from other Parquet files, such as an export.

        The shuffle is skipped if the source layout is already suitable. Rows that must be sorted are
        read in small splits, as they are many times larger in memory than on disk.
        """
        layout = inspect_layout(source, self.partition_column)
        if not layout.is_writable:
            self.append(with_row_index(source), layout.sizes)
            return
        n_tasks = estimate_sort_tasks(self.spark, layout) if self.sort_columns else None
        with session_setting(
            source.sparkSession, "spark.sql.files.minPartitionNum", n_tasks
        ):
            self.append(
                source, layout.sizes, shuffle=False, task_dates=layout.task_dates
            )

    def insert_first_copies(
        self, events: DataFrame, sizes: PerDate | None = None
    ) -> None:
        """Deduplicate ``events``, keeping the earliest record, and insert those not yet stored.

        Only existing rows with the same dates are checked, so ``sizes`` must list every event date.
        """
        sizes = sizes or count_rows_per_date(events)
        existing = self.read_event_dates(sizes)
        new_events = deduplicate_events_partitioned(
            EventPartitioner(events, existing), events, unless_in=existing
        )
        self.append(new_events, sizes, shuffle=False)

    def merge(
        self, upserts: DataFrame, key: Sequence[str], deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key, rewriting only the affected partitions.

        ``deletes`` must contain the key and the partition column. A row that moves to another
        partition needs a delete for the old one. Both inputs are evaluated more than once.
        """
        merge_columns = list(dict.fromkeys([*key, self.partition_column]))
        changed_keys = upserts.select(*merge_columns)
        upsert_dates = collect_distinct_dates(upserts, self.partition_column)
        delete_only_dates = set()
        if deletes is not None:
            changed_keys = changed_keys.unionByName(deletes.select(*merge_columns))
            delete_only_dates = (
                collect_distinct_dates(deletes, self.partition_column) - upsert_dates
            )

        dates_to_clear = delete_only_dates & self.partitions()
        if dates_to_clear:
            remaining_rows = exclude_stored_keys(
                self.read(dates_to_clear), changed_keys, key
            )
            dates_to_clear -= collect_distinct_dates(
                remaining_rows, self.partition_column
            )

        unchanged_rows = exclude_stored_keys(
            self.read(upsert_dates | delete_only_dates), changed_keys, key
        )
        self.replace_partitions(
            unchanged_rows.unionByName(upserts.select(*self.schema.names))
        )
        self.clear(dates_to_clear)

    def _paths(self, partitions: Iterable[dt.date | None] | None) -> list[str]:
        if partitions is None:
            return [self.folder.path] if self.folder.exists() else []
        matching_dates = self.partitions().intersection(partitions)
        return sorted(self._partition_folder(day).path for day in matching_dates)

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.options(**options).parquet(*paths).select(*self.schema.names)

    def _write(
        self,
        df: DataFrame,
        sizes: PerDate | None,
        mode: str,
        *,
        shuffle: bool = True,
        task_dates: int | None = None,
    ) -> None:
        for tracker in self._watches:
            tracker.dates = (
                None
                if sizes is None or tracker.dates is None
                else {*tracker.dates, *sizes}
            )
        file_name = "-".join(["part", *(tracker.tag for tracker in self._watches)])
        columns = map(_conform_column, self.schema)
        if shuffle:
            df = (
                df.withColumn(
                    "_share", date_salt(df, self.partition_column, sizes or {})
                )
                .selectExpr(*columns, "_share")
                .hint("rebalance", self.partition_column, "_share")
                .drop("_share")
            )
        else:
            df = df.selectExpr(*columns)
        if self.sort_columns or not task_dates or task_dates >= _MAX_OPEN_FILES:
            df = df.sortWithinPartitions(self.partition_column, *self.sort_columns)
            n_open_files, max_writers = 1, None
        else:
            n_open_files = task_dates
            max_writers = _MAX_OPEN_FILES
        spark = df.sparkSession
        writer = (
            df.write.mode(mode)
            .options(partitionOverwriteMode="dynamic", **_get_commit_options())
            .options(**_get_encoding_options(spark, n_open_files))
            .option("mapreduce.output.basename", file_name)
            .partitionBy(self.partition_column)
        )
        try:
            with session_setting(
                spark, "spark.sql.maxConcurrentOutputFileWriters", max_writers
            ):
                writer.parquet(self.create().folder.path)
        except (PySparkException, Py4JJavaError) as error:
            null_violation = re.search(rf"{_NULL_MESSAGE} (\w+)", str(error))
            if null_violation and "USER_RAISED_EXCEPTION" in str(error):
                raise RequiredColumnError(
                    null_violation[1], self.folder.path
                ) from error
            raise
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self.catalog_name:
            self.spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")

    def _partition_folder(self, day: dt.date | None) -> Folder:
        return self.folder / f"{self.partition_column}={day or _NULL_PARTITION}"

    def _file_order_schema(self) -> StructType:
        """Return the schema in scan order, with the partition column last."""
        return StructType(
            sorted(self.schema, key=lambda f: f.name == self.partition_column)
        )


class IngestDateTable(Table):
    """Events partitioned by ``ingest_date``, with an index of the event dates in each partition.

    The index keeps the cost of event lookups independent of the length of the table's history. It
    is written before the data, so it may list extra dates but never omits one.
    """

    def read_event_dates(self, dates: Collection[dt.date | None]) -> DataFrame:
        """Read the events for the given dates, pruning partitions by the index before file listing."""
        date_index = self.note("event_dates").read({})
        requested = set(map(str, dates))
        ingest_dates = (
            day
            for day in self.partitions()
            if requested & {*date_index.get(str(day), requested)}
        )
        return filter_dates(self.read(ingest_dates), dates)

    def append(
        self,
        df: DataFrame,
        sizes: PerDate | None = None,
        *,
        shuffle: bool = True,
        task_dates: int | None = None,
        date_pairs: Collection[tuple[dt.date, dt.date | None]] | None = None,
    ) -> None:
        """Append ``df``. Pass its (ingest date, event date) pairs to avoid an extra scan."""
        self._note_dates(_collect_date_pairs(df) if date_pairs is None else date_pairs)
        super().append(df, sizes, shuffle=shuffle, task_dates=task_dates)

    def replace_partitions(
        self, df: DataFrame, sizes: PerDate | None = None, *, shuffle: bool = True
    ) -> None:
        self._note_dates(_collect_date_pairs(df))
        super().replace_partitions(df, sizes, shuffle=shuffle)

    def _note_dates(self, pairs: Collection[tuple[dt.date, dt.date | None]]) -> None:
        metadata = self.note("event_dates")
        date_index = metadata.read({})
        # Scan externally written partitions once to backfill the index.
        if unindexed := {
            day for day in self.partitions() if str(day) not in date_index
        }:
            pairs = [*pairs, *_collect_date_pairs(self.read(unindexed))]
        merged = {str(day): set() for day in unindexed} | {
            day: {*dates} for day, dates in date_index.items()
        }
        for ingest_date, event_date in pairs:
            merged.setdefault(str(ingest_date), set()).add(str(event_date))
        if (
            updated_index := {day: sorted(dates) for day, dates in merged.items()}
        ) != date_index:
            metadata.write(updated_index)


def _collect_date_pairs(events: DataFrame) -> list[tuple[dt.date, dt.date | None]]:
    return events.select("ingest_date", "event_date").distinct().collect()


def _get_commit_options() -> dict[str, int]:
    return {
        # Publish files on job commit, not on each task commit.
        "mapreduce.fileoutputcommitter.algorithm.version": 1,
        # By default, all jobs share attempt 0 and its staging folder of committed tasks. The next
        # job would publish a killed job's leftover files along with its own, duplicating rows.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
    }


def _get_encoding_options(
    spark: SparkSession, n_open_files: int
) -> dict[str, str | int]:
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
        "parquet.dictionary.page.size": _DICTIONARY_BYTES_PER_TASK // n_open_files,
        "parquet.block.row.count.limit": _MAX_ROWS_PER_GROUP,
    }


def _conform_column(column: StructField) -> str:
    """Return SQL that casts the column to its declared type and raises on null if it is required."""
    expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = f"coalesce({expr}, raise_error('{_NULL_MESSAGE} {column.name}'))"
    return f"{expr} AS {column.name}"
