"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and a failed overwrite leaves the folder empty. So every
write goes to a new folder and is committed by a small versioned manifest that lists the table's folders. Readers
use the latest manifest and never see an uncommitted write.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    substring_index,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_index, month_start
from tillhouse.sources import files

# Called with a table's name and rows before they are published. It raises to reject the write.
Audit = Callable[[str, DataFrame], None]
Schema = StructType | str

ALL_MONTHS = "all"
UNDATED = "undated"
# Commit metadata key that pins an earlier version which a job still reads.
BASE_VERSION = "base_version"
# Every write adds folders. Once a partition or unpartitioned table has this many small ones, they are compacted.
MAX_SMALL_FOLDERS = 24
SMALL_FOLDER_BYTES = 64 << 20


def month_label(timestamp: Column | str) -> Column:
    """Return the month partition label for a timestamp, such as `2024-03`."""
    return coalesce(
        substring_index(to_date(timestamp).cast("string"), "-", 2), lit(UNDATED)
    )


def distinct_months(rows: DataFrame, timestamp: Column | str) -> list[str]:
    """Return the sorted, distinct month labels of the `timestamp` column."""
    month_starts = rows.select(month_start(timestamp).alias("start")).distinct()
    return sorted(
        label for (label,) in month_starts.select(month_label("start")).collect()
    )


def months_spanned(
    rows: DataFrame, start_time: Column | str, end_time: Column | str
) -> list[str]:
    """Return the labels of all months between any row's `start_time` and `end_time`, inclusive."""
    spans = (
        rows.select(month_index(start_time), month_index(end_time)).distinct().collect()
    )
    indices = sorted({index for start, end in spans for index in range(start, end + 1)})
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in indices]


@dataclass(frozen=True)
class Manifest:
    """One version of a table. `marks` is metadata, committed with the data, that records which input it contains.

    `folders` may also list individual files. `small` lists those awaiting compaction; `rows` is the count, if known.
    """

    schema: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)
    small: list[str] = field(default_factory=list)
    rows: int | None = None


class PublishedTable:
    """A snapshot of a table as of this object's creation or its last commit.

    Publishing raises FileExistsError if another run has committed in between, which prevents lost updates.
    With `month_of`, rows are partitioned by that column's month, and partitions are read and rewritten independently.
    With `sort_by`, each file covers a narrow range of these columns; rows where the first is null are stored separately.
    An `unsorted` table is only partitioned by month, which requires no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        empty_schema: Schema | None = None,
        *,
        month_of: str | None = None,
        sort_by: tuple[str, ...] = (),
        unsorted: bool = False,
        audit: Audit | None = None,
    ):
        self.spark = spark
        self.path = path
        self._empty_schema = empty_schema
        self._month_of = month_of
        self._sort_by = sort_by
        self._unsorted = unsorted
        self._audit = audit
        self._journal = files.Journal(spark, f"{path}/_versions")
        self.version = self._journal.last_number()
        self._manifest = self._manifest_of(self.version)
        if not self.exists and set(files.list_child_names(spark, path)) - {"data"}:
            raise ValueError(
                f"{path} holds files but no table; keep them elsewhere and adopt them"
            )

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_kept_by_month(self) -> bool:
        return ALL_MONTHS not in self._manifest.folders

    @property
    def marks(self) -> dict:
        return self._manifest.marks

    @property
    def folders(self) -> dict[str, list[str]]:
        """The Parquet folders that make up the table, by month."""
        return {
            month: [self._resolve(f) for f in entries]
            for month, entries in self._manifest.folders.items()
        }

    @property
    def written_months(self) -> list[str]:
        """The month partitions that this version wrote to."""
        return [
            month
            for month, entries in self._manifest.folders.items()
            if any(map(self._is_written, entries))
        ]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given months. A table that was never published is empty."""
        return self._rows(self._manifest, months)

    def read_with_file(self) -> DataFrame:
        """Read all rows, adding each row's source path as a `file` column."""
        file_path = (
            col("_metadata.file_path")
            if self._manifest.folders
            else lit(None).cast("string")
        )
        return self.read().withColumn("file", file_path)

    def read_written_and_kept(self) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the rows written by this version, and the rows in files carried over unchanged."""
        entries = [
            entry
            for month_entries in self._manifest.folders.values()
            for entry in month_entries
        ]
        written = [entry for entry in entries if self._is_written(entry)]
        schema = self._manifest.schema
        return self._read_entries(written, schema), self._read_entries(
            set(entries).difference(written), schema
        )

    def count(self) -> int:
        return (
            self.read().count() if self._manifest.rows is None else self._manifest.rows
        )

    def read_required(self) -> DataFrame:
        """Read all rows, raising FileNotFoundError if the table was never published."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self.read()

    def read_from_last_month(self) -> DataFrame:
        """Read the latest month partition, or the whole table if it is not partitioned by month."""
        months = [
            month
            for month in self._manifest.folders
            if month not in (ALL_MONTHS, UNDATED)
        ]
        return (
            self.read([max(months)])
            if months and self.is_kept_by_month
            else self.read_required()
        )

    def read_version(
        self, version: int, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of an earlier version."""
        return self._rows(self._manifest_of(version), months)

    def superseded_folders(self, versions_kept: int) -> list[str]:
        """List the table's own folders that no retained version references, excluding writes that may still commit."""
        retained = range(
            max(self.version - max(versions_kept, 1), 0) + 1, self.version + 1
        )
        manifests = [
            self._manifest_of(version)
            for version in {*retained, self.marks.get(BASE_VERSION, 0)}
        ]
        referenced = {
            folder
            for manifest in manifests
            for entries in manifest.folders.values()
            for folder in entries
        }
        referenced |= {file.rpartition("/")[0] for file in referenced}
        writes = files.list_child_names(self.spark, f"{self.path}/data")
        finished = [
            f"data/{write}"
            for write in writes
            if int(write.partition("-")[0]) <= self.version
        ]
        written = [
            folder for write in finished for _, folder in self._folders_in(write)
        ]
        return [self._resolve(folder) for folder in written if folder not in referenced]

    def adopt(self, folders: list[str], schema: str) -> None:
        """Register existing Parquet files as the table's data, without copying or ever modifying them."""
        paths = [files.qualify_path(self.spark, folder) for folder in folders]
        self._publish(Manifest(schema, {ALL_MONTHS: paths}, self.marks))

    def replace(
        self, rows: DataFrame, metadata: dict | None = None, *, ranged: bool = False
    ) -> None:
        """Overwrite the table. Set `ranged` to skip the shuffle if `rows` is already range-partitioned by `sort_by`."""
        self._write(rows, {}, metadata, ranged=ranged)

    def append(self, rows: DataFrame, metadata: dict | None = None) -> None:
        self._write(rows, self._manifest.folders, metadata)

    def rewrite(
        self,
        months: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        metadata: dict | None = None,
    ) -> None:
        """Rewrite the `months` partitions by applying `transform`. Other months keep their files, and may gain rows.

        Adopted files are not yet partitioned. `transform` then gets every row and must leave other months unchanged.
        """
        if self.is_kept_by_month:
            retained = {
                month: entries
                for month, entries in self._manifest.folders.items()
                if month not in months
            }
            self._write(transform(self.read(months)), retained, metadata)
        else:
            self.replace(transform(self.read()), metadata)

    def rewrite_files(
        self,
        uris: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        metadata: dict | None,
        added: int,
    ) -> None:
        """Rewrite some of the table's own files by applying `transform`. `added` is the net change in row count."""
        replaced = set(files.to_relative_names(self.spark, self.path, list(uris)))
        affected_folders = {file.rpartition("/")[0] for file in replaced}

        def list_retained(entry: str) -> list[str]:
            names = (
                files.list_child_names(self.spark, self._resolve(entry))
                if entry in affected_folders
                else []
            )
            return [
                part
                for part in [f"{entry}/{name}" for name in names] or [entry]
                if part not in replaced
            ]

        retained = {
            month: sum(map(list_retained, entries), [])
            for month, entries in self._manifest.folders.items()
        }
        rows = transform(self._read_entries(replaced, self._manifest.schema))
        self._write(
            rows,
            {month: paths for month, paths in retained.items() if paths},
            metadata,
            self.count() + added,
        )

    def _manifest_of(self, version: int) -> Manifest:
        return Manifest(**self._journal.read(version))

    def _is_written(self, entry: str) -> bool:
        return entry.startswith(f"data/{self.version:06d}-")

    def _resolve(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _read_entries(self, entries: Collection[str], schema: str | None) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], schema or self._empty_schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self._resolve, entries))

    def _rows(
        self, manifest: Manifest, months: Collection[str] | None = None
    ) -> DataFrame:
        selected = [
            month
            for month in manifest.folders
            if months is None or month in (ALL_MONTHS, *months)
        ]
        rows = self._read_entries(
            [entry for month in selected for entry in manifest.folders[month]],
            manifest.schema,
        )
        if months is not None and ALL_MONTHS in selected:
            return rows.filter(month_label(self._month_of).isin(list(months)))
        return rows

    def _write(
        self,
        rows: DataFrame,
        retained: dict[str, list[str]],
        metadata: dict | None,
        row_count: int | None = None,
        ranged: bool = False,
    ) -> None:
        schema = rows.schema.toNullable().toDDL()
        folders, small = {
            month: list(entries) for month, entries in retained.items()
        }, set(self._manifest.small)

        def write_rows(new_rows: DataFrame, ranged: bool = False) -> None:
            for month, folder in self._write_files(new_rows, ranged):
                folders.setdefault(month, []).append(folder)
                if files.size(self.spark, self._resolve(folder)) < SMALL_FOLDER_BYTES:
                    small.add(folder)

        write_rows(rows, ranged)
        months_to_compact = [
            month
            for month in folders
            if len(small.intersection(folders[month])) >= MAX_SMALL_FOLDERS
        ]
        if entries_to_compact := [
            entry
            for month in months_to_compact
            for entry in folders[month]
            if entry in small
        ]:
            folders |= {
                month: [entry for entry in folders[month] if entry not in small]
                for month in months_to_compact
            }
            write_rows(self._read_entries(entries_to_compact, schema).hint("rebalance"))
        remaining_small = [
            entry for entries in folders.values() for entry in entries if entry in small
        ]
        manifest = Manifest(
            schema, folders, self.marks | (metadata or {}), remaining_small, row_count
        )
        if self._audit:
            self._audit(self.name, self._rows(manifest))
        self._publish(manifest)

    def _write_files(self, rows: DataFrame, ranged: bool) -> list[tuple[str, str]]:
        folder = f"data/{self.version + 1:06d}-{uuid4().hex[:12]}"
        sort_cols = self._sort_by or ([self._month_of] if self._month_of else [])
        if sort_cols:
            rows = self._in_ranges(rows, sort_cols, ranged)
        rows.write.parquet(
            self._resolve(folder),
            partitionBy=["month"] if sort_cols else [],
            compression="snappy",
        )
        return self._folders_in(folder)

    def _in_ranges(
        self, rows: DataFrame, sort_cols: Sequence[str], ranged: bool
    ) -> DataFrame:
        """Range-partition and sort the rows to enable data skipping, and add the `month` partition column."""
        is_null_key = isnull(sort_cols[0])
        # Format month labels only after the shuffle, since Spark recomputes the partition keys to sample them.
        months = [month_index(self._month_of)] if self._month_of else []
        label = month_label(self._month_of) if self._month_of else lit(ALL_MONTHS)
        if self._unsorted:
            return rows.withColumn("month", label)
        # The row hash spreads a skewed key across partitions.
        ranged_df = (
            rows
            if ranged
            else rows.repartitionByRange(
                *months, is_null_key, *sort_cols, xxhash64(*rows.columns)
            )
        )
        labelled_df = ranged_df.withColumn(
            "month", concat_ws("~", label, when(is_null_key, "null"))
        )
        return labelled_df.sortWithinPartitions("month", *sort_cols)

    def _folders_in(self, write_folder: str) -> list[tuple[str, str]]:
        """Return the (month, folder) pairs produced by one write."""
        if not (self._month_of or self._sort_by):
            return [(ALL_MONTHS, write_folder)]
        names = files.list_child_names(self.spark, self._resolve(write_folder))
        return [
            (name.removeprefix("month=").partition("~")[0], f"{write_folder}/{name}")
            for name in names
        ]

    def _publish(self, manifest: Manifest) -> None:
        self._journal.add(self.version + 1, asdict(manifest))
        self.version += 1
        self._manifest = manifest
