"""Read and write the CSV files, with headers, used for the silver layer and reports."""

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.sources.files import read_first_lines
from tillhouse.sources.metering import ObservedDataFrame

# RFC 4180 quoting, so that commas, quotes, line breaks and surrounding spaces survive a round trip.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **DIALECT,
    # Fail on a header that does not match the declared schema instead of misaligning columns.
    "enforceSchema": "false",
    # With a Unicode noncharacter as the null marker, an empty field is null and a quoted one is an empty string.
    "nullValue": "\uffff",
}
# Uncompressed, order lines would take ten times as much storage as they do in a table.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
MAX_ROWS_PER_FILE = 2_000_000


def csv_writer(
    rows: DataFrame, rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrameWriter:
    return rows.write.format("csv").options(
        **DIALECT, maxRecordsPerFile=min(rows_per_file, MAX_ROWS_PER_FILE)
    )


def write_csv(rows: DataFrame, path: str, **csv_options: str) -> None:
    """Write `rows` as CSV, overwriting any existing output."""
    csv_writer(rows).options(**csv_options).mode("overwrite").save(path)


def write_csv_deliveries(
    rows: DataFrame, path: str, overwrite_dates: Collection[str] = ()
) -> None:
    """Write CSV partitioned by `delivery_date`, overwriting the partitions in `rows` and leaving the others intact.

    Partitions listed in `overwrite_dates` are cleared even if there are no new rows for them.
    """
    observed = ObservedDataFrame(
        rows, days=collect_set("delivery_date").cast("array<string>")
    )
    writer = csv_writer(observed.rows).partitionBy("delivery_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)
    for day in set(overwrite_dates).difference(observed.figures()["days"]):
        write_csv(rows.drop("delivery_date").limit(0), f"{path}/delivery_date={day}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by a job, failing on any malformed row."""
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.options(**READ_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(declared_schema)
        .csv(path)
    )
    return df.select(*declared_schema.names)


def read_headers(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the column names of each file, trimmed and lowercased."""
    lines = read_first_lines(spark, paths)
    return [
        tuple(name.strip(" ").lower() for name in next(csv.reader([line])))
        for line in lines
    ]


def read_csv_by_headers(
    spark: SparkSession, folder: str, file_names: Collection[str], schema: str
) -> DataFrame:
    """Like `read_csv`, but read the given files under `folder` and merge their schemas by column name.

    Columns in `schema` come first, with their declared types. Extra columns are strings, null for files that lack them.
    """
    declared_schema = StructType.fromDDL(schema)
    paths_by_header = defaultdict(list)
    paths = [f"{folder}/{name}" for name in sorted(file_names)]
    for path, header in zip(paths, read_headers(spark, paths), strict=True):
        paths_by_header[header].append(path)
    dfs = [spark.createDataFrame([], declared_schema).limit(0)]
    for header, group_paths in paths_by_header.items():
        fields = [
            (
                declared_schema[name]
                if name in declared_schema.names
                else StructField(name, StringType())
            )
            for name in header
        ]
        reader = spark.read.options(
            **READ_OPTIONS, multiLine=True, mode="FAILFAST", basePath=folder
        )
        dfs.append(
            reader.option("enforceSchema", True)
            .schema(StructType(fields))
            .csv(group_paths)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
