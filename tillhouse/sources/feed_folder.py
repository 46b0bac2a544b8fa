"""The bronze landing folder for a feed's CSV files, each of which has a header row."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.text import empty_as_null
from tillhouse.schemas import Feed
from tillhouse.sources import files
from tillhouse.sources.csv_files import (
    GZIP_OPTIONS,
    READ_OPTIONS,
    csv_writer,
    read_headers,
)
from tillhouse.sources.published import PublishedTable

MIN_ROWS_PER_FILE = 20_000
# Key in a table's `marks` metadata that names the staging folder to be released to bronze.
HELD_DIR = "held"


@dataclass(frozen=True)
class FeedFolder:
    """Reads a feed's fields as strings, resolved from each file's header, and adds each row's delivery time.

    The delivery time comes from the partition folder (`delivery_date=2024-01-31`), falling back to a column in the
    file and then to `delivered`. Extra columns are ignored, and missing fields are null.

    Large files are split across tasks, unless `quoted_line_breaks` enables multiline rows.
    """

    spark: SparkSession
    path: str
    feed: Feed
    delivered: str | None = None
    quoted_line_breaks: bool = False

    def files(self) -> DataFrame:
        return files.list_data_files(self.spark, self.path)

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the well-formed rows from `file_names`, or from all files by default."""
        return filter_well_formed(self.scan(file_names))

    def scan(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read all rows, including malformed ones, with their source `file`.

        `malformed` holds the raw text of rows with the wrong number of fields or no parseable delivery time.
        """
        file_names = (
            [file.name for file in self.files().collect()]
            if file_names is None
            else sorted(file_names)
        )
        paths_by_layout = defaultdict(list)
        paths = [f"{self.path}/{name}" for name in file_names]
        for name, path, header in zip(
            file_names, paths, read_headers(self.spark, paths), strict=True
        ):
            if header:
                paths_by_layout[header, name.startswith(f"{self.feed.stamp}=")].append(
                    path
                )
        if not paths_by_layout:
            return self.spark.createDataFrame(
                [], f"{self.feed.schema}, file string, malformed string"
            ).limit(0)
        return reduce(
            DataFrame.union,
            [
                self._scan(group_paths, *layout)
                for layout, group_paths in paths_by_layout.items()
            ],
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream well-formed rows. Files must have the declared header and all supply the delivery time the same way.

        With `batch_bytes`, a backlog is read in micro-batches of about that size, in whole files, oldest first.
        """
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = self.spark.readStream.options(**self._options, **rate_limit)
        visible_glob = f"{self.path}/[^_.]*"
        # The delivery time comes last because that is where Spark puts it if it is a partition column.
        rows = reader.schema(
            f"{self.feed.text_schema}, malformed string, {self.feed.stamp} string"
        ).csv(visible_glob)
        return filter_well_formed(
            self._typed(rows, {name: col(name) for name in rows.columns})
        )

    def land(self, rows: DataFrame) -> None:
        """Write rows atomically as new gzip files, for example to replay an archive."""
        self.release(self.hold(rows, **GZIP_OPTIONS))

    def hold(self, rows: DataFrame, **csv_options: str) -> str:
        """Write rows to a hidden staging folder, one file per core if there are enough rows, and return its name.

        For exactly-once delivery, commit that name under `HELD_DIR` in the `marks` of the table that tracks the rows,
        and call `release_held_by` both before and after.
        """
        dir_name = f"landed-{uuid4().hex}"
        rows_per_core = rows.count() // self.spark.sparkContext.defaultParallelism + 1
        output_df = rows.select(*self.feed.fields, col(self.feed.stamp).cast("string"))
        csv_writer(output_df, max(rows_per_core, MIN_ROWS_PER_FILE)).options(
            **csv_options
        ).save(f"{self.path}/_{dir_name}")
        return dir_name

    def release(self, dir_name: str) -> None:
        """Make the staging folder `dir_name` visible to batch loads and streams."""
        files.rename(self.spark, f"{self.path}/_{dir_name}", f"{self.path}/{dir_name}")

    def release_held_by(self, table: PublishedTable) -> None:
        dir_name = table.marks.get(HELD_DIR)
        if dir_name and files.exists(self.spark, f"{self.path}/_{dir_name}"):
            self.release(dir_name)

    @property
    def _options(self) -> dict:
        # Disable column pruning: Spark only checks a row's field count when it parses every field.
        validation_options = {
            "columnNameOfCorruptRecord": "malformed",
            "columnPruning": False,
        }
        return {
            **READ_OPTIONS,
            **validation_options,
            "multiLine": self.quoted_line_breaks,
            "basePath": self.path,
        }

    def _scan(
        self, paths: list[str], header: tuple[str, ...], is_partitioned: bool
    ) -> DataFrame:
        delivery_col = self.feed.stamp
        raw_cols = [f"field_{index}" for index in range(len(header))]
        column_map = {
            name: col(raw_cols[header.index(name)])
            for name in (*self.feed.fields, delivery_col)
            if name in header
        }
        if is_partitioned:
            raw_cols.append(delivery_col)
            column_map[delivery_col] = col(delivery_col)
        elif delivery_col not in column_map:
            if not self.delivered:
                raise ValueError(
                    f"{paths[0]} does not say when it was delivered, and no date was given for it"
                )
            column_map[delivery_col] = lit(self.delivered)
        reader = self.spark.read.options(**self._options).option("enforceSchema", True)
        schema = ", ".join(f"{name} string" for name in (*raw_cols, "malformed"))
        return self._typed(reader.schema(schema).csv(paths), column_map)

    def _typed(self, rows: DataFrame, column_map: dict[str, Column]) -> DataFrame:
        fields = [
            column_map.get(field, lit(None).cast("string"))
            for field in self.feed.fields
        ]
        delivery_time = column_map[self.feed.stamp].try_cast(self.feed.stamp_type)
        # Spark disallows reading only the corrupt record column. A nullable expression keeps the fields in every scan.
        reconstructed_row = empty_as_null(
            array_join(array(*rows.drop("malformed").columns), ",", '""')
        )
        raw_text = coalesce("malformed", reconstructed_row)
        return rows.select(
            *[
                empty_as_null(field).alias(name)
                for name, field in zip(self.feed.fields, fields, strict=True)
            ],
            delivery_time.alias(self.feed.stamp),
            col("_metadata.file_path").alias("file"),
            when(isnotnull("malformed") | isnull(delivery_time), raw_text).alias(
                "malformed"
            ),
        )


def filter_well_formed(scanned: DataFrame) -> DataFrame:
    """Drop malformed rows from a `scan` result and return the rest in the feed's schema."""
    return scanned.filter(isnull("malformed")).drop("file", "malformed")
