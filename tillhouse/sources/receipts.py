"""Track which bronze files have been loaded, so that a restart neither skips nor reprocesses any.

A small state record tracks the batch in progress. Once it completes, its files are added to a loaded-files table,
which Spark joins to the listing of the bronze folder. Only the names of new files are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql.functions import array_intersect, col, lit, size

from tillhouse.schemas import Feed
from tillhouse.sources import files
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.warehouse import Warehouse

LAST_BATCH = "last_batch"
LOADED_FILES_SCHEMA = "name string, tag string, days array<string>, digest string"


@dataclass(frozen=True)
class BatchState:
    """The progress of a feed's latest batch.

    `files` maps its bronze files to their tags, and `file_days` to their delivery dates, for the daily feeds.
    `digest` identifies its silver rows; it is None until they are completely written. `counts` are the row counts
    after each load stage. `silver_totals` and `gold_totals` are output metrics collected during the writes;
    `gold_totals` is empty unless the whole table was written.
    """

    files: dict[str, str] = field(default_factory=dict)
    file_days: dict[str, list[str]] = field(default_factory=dict)
    digest: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    merged: bool = False
    silver_totals: dict[str, float] = field(default_factory=dict)
    gold_totals: dict[str, float] = field(default_factory=dict)

    @property
    def days(self) -> list[str]:
        return sorted(set().union(*self.file_days.values()))

    @property
    def mark(self) -> dict:
        """Commit metadata that identifies the last batch merged into a gold table."""
        return {LAST_BATCH: self.digest}

    def is_in(self, gold: PublishedTable) -> bool:
        """Check if `gold` has this batch. Commit metadata covers a crash between publishing and saving the state."""
        return (
            gold.exists
            and self.digest is not None
            and (self.merged or self.mark.items() <= gold.marks.items())
        )


class BatchStateStore:
    """The batch states and loaded files of one feed, stored alongside its silver files."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.feed = feed
        self._bronze = warehouse.bronze(feed)
        self._loaded = warehouse.silver_table(
            f"loaded_files/{feed.name}", LOADED_FILES_SCHEMA
        )
        self._journal = files.Journal(
            warehouse.spark, f"{warehouse.layers.silver}/_receipts/{feed.name}"
        )
        self._number = self._journal.last_number()
        self.latest = BatchState(**self._journal.read(self._number))

    def record(self, state: BatchState) -> None:
        self._journal.add(self._number + 1, asdict(state))
        self._number += 1
        self.latest = state

    def next_batch(self, gold: PublishedTable) -> BatchState | None:
        """Return a batch of the bronze files not yet in `gold`, or None if there are none or silver has exactly these.

        If the gold table is missing, every file counts as pending, so the table is rebuilt.
        """
        if self.latest.is_in(gold):
            self._file_away(self.latest)
        elif self._loaded.folders and not gold.exists:
            self._loaded.replace(self._loaded.read().limit(0))
        pending = dict(
            sorted(
                self._bronze.files()
                .join(self._loaded.read(), ["name", "tag"], "left_anti")
                .collect()
            )
        )
        if not pending or (
            self.latest.digest
            and not self.latest.merged
            and pending == self.latest.files
        ):
            return None
        return BatchState(files=pending)

    def batch_to_merge(self, gold: PublishedTable) -> BatchState | None:
        """Return the batch pending in silver, or None if it is already merged into `gold`."""
        if self.latest.digest is None:
            raise FileNotFoundError(
                f"No finished silver load of the {self.feed.name} feed"
            )
        return None if self.latest.is_in(gold) else self.latest

    def came_before(self, batch: BatchState) -> bool:
        """Check whether a batch with the same rows was ever merged before, regardless of file names."""
        return (
            self._loaded.exists
            and not self._loaded.read().filter(col("digest") == batch.digest).isEmpty()
        )

    def earlier_files(self, days: Collection[str]) -> dict[tuple[str, ...], list[str]]:
        """Return the loaded files still in bronze that have rows for any of `days`, grouped by their matching days."""
        if not self._loaded.exists or not days:
            return {}
        overlap_df = self._loaded.read().withColumn(
            "days", array_intersect("days", lit(list(days)))
        )
        files_by_days = defaultdict(list)
        for file in (
            overlap_df.filter(size("days") > 0)
            .join(self._bronze.files(), ["name", "tag"])
            .collect()
        ):
            files_by_days[tuple(file.days)].append(file.name)
        return files_by_days

    def _file_away(self, merged_batch: BatchState) -> None:
        if self._loaded.marks.get("receipt") != self._number:
            rows = [
                {
                    "name": name,
                    "tag": tag,
                    "days": merged_batch.file_days.get(name, []),
                    "digest": merged_batch.digest,
                }
                for name, tag in merged_batch.files.items()
            ]
            files_df = self._loaded.spark.createDataFrame(
                pa.Table.from_pylist(rows), LOADED_FILES_SCHEMA
            )
            self._loaded.append(files_df.coalesce(1), {"receipt": self._number})
