"""Parsing of landed CSV files whose headers may not match the feed's schema.

Files are processed as numbered lines, so large files can be split across tasks and malformed lines can
be reported with their line numbers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import CUSTOMER_FEED, FEEDS, ORDER_FEED, PRODUCT_FEED
from tillhouse.sources.files import list_child_names

VALUE_COLUMNS = tuple(
    dict.fromkeys(ORDER_FEED.fields + CUSTOMER_FEED.fields + PRODUCT_FEED.fields)
)
LINE_COLUMNS = ("file_name", "line_no", "feed")

# Matches one quoted, unquoted or empty field and its trailing comma. Spark's built-in CSV parser repairs
# unclosed quotes, so it cannot be used to detect malformed lines.
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files under `landing_dir` as numbered lines, using each top-level subfolder as the feed name."""
    lines = reduce(
        DataFrame.unionByName,
        [
            _read_lines(spark, landing_dir, feed)
            for feed in list_child_names(spark, landing_dir)
        ],
    )
    numbered = with_running_totals(
        lines, ["block", "place"], ["file_name"], line_no=lit(1)
    )
    return numbered.select(*LINE_COLUMNS, "line_text")


def _read_lines(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's lines with their file split offset (`block`) and their order within the partition (`place`)."""
    relative_path = substring_index("_metadata.file_path", f"/{feed}/", -1)
    return spark.read.text(f"{landing_dir}/{feed}", recursiveFileLookup=True).select(
        concat(lit(f"{feed}/"), relative_path).alias("file_name"),
        lit(feed).alias("feed"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )


def parse_lines(landing_lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line, resolving columns by name from its file's header.

    A line is flagged `malformed`, with null values, if it or its header has invalid quoting, if their field
    counts differ, or if the header is missing.
    """
    tokenized = landing_lines.withColumn("fields", _fields("line_text"))
    column_names = transform("fields", lambda field: ascii_lower(trim(_unquote(field))))
    headers = (
        tokenized.filter((col("line_no") == 1) & _is_well_formed())
        .select("file_name", column_names.alias("names"))
        .select(
            "file_name",
            size("names").alias("width"),
            *[
                array_position("names", name).cast("int").alias(f"{name}_at")
                for name in VALUE_COLUMNS
            ],
        )
    )
    is_valid = coalesce(
        _is_well_formed() & (size("fields") == col("width")), lit(False)
    )
    lines = lookup_join(
        tokenized.filter(_is_data_line()), headers, "file_name", "left"
    ).withColumn("malformed", ~is_valid)
    raw_values = {
        name: when(~col("malformed"), get("fields", col(f"{name}_at") - 1))
        for name in VALUE_COLUMNS
    }
    values = [_unquote(col(name)).alias(name) for name in VALUE_COLUMNS]
    return lines.withColumns(raw_values).select(
        *LINE_COLUMNS, "malformed", *values, "line_text"
    )


def parse_date_from_file_name() -> Column:
    """Parse the second path segment of a `file_name` like `orders/2024-07-01/a.csv` as a date; null if invalid."""
    segment = get(split("file_name", "/"), 1)
    return when(
        segment.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        segment.try_cast("date"),
    )


def detect_schema_drift(landing_lines: DataFrame) -> DataFrame:
    """Report missing, added and reordered columns in each file's header relative to its feed's schema."""
    header = ascii_lower(replace("line_text", lit('"')))
    actual = array_distinct(
        array_remove(transform(split(header, ","), lambda name: trim(name)), "")
    )
    expected = coalesce(
        *[when(col("feed") == feed.name, lit(list(feed.fields))) for feed in FEEDS],
        array().cast("array<string>"),
    )
    headers = landing_lines.filter(col("line_no") == 1).withColumns(
        {"names": actual, "expected": expected}
    )
    line_counts = landing_lines.filter(_is_data_line()).groupBy("file_name").count()
    return headers.join(line_counts, "file_name", "left").select(
        "file_name",
        "feed",
        array_join(sort_array(array_except("expected", "names")), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except("names", "expected")), ",").alias(
            "added_columns"
        ),
        (
            array_intersect("names", "expected") != array_intersect("expected", "names")
        ).alias("reordered"),
        coalesce("count", lit(0)).alias("data_lines"),
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _fields(line_col: str) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line_col, lit(",")), lit(CSV_FIELD_PATTERN), 1)


def _is_well_formed() -> Column:
    return array_join("fields", ",") == col("line_text")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
