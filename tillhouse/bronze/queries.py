"""Queries that run the bronze jobs on an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze import jobs, landing
from tillhouse.sources.extract import open_extract


def country_reference_load(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the country service's JSON documents into a table of names, codes and regions.

    Returns one row per country name, using the first listed continent as the region. Malformed or incomplete documents
    are skipped so that one bad response cannot fail the customer load.
    """
    return jobs.load_countries(open_extract(spark, folder).warehouse()).read()


def bronze_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed files by their own headers into bronze tables, and quarantine malformed lines.

    Returns one row per non-empty data line, read back from the output tables. Values are untrimmed strings, or null if
    the column is missing from the file or the line is `malformed`.
    """
    extract = open_extract(spark, folder)
    warehouse = extract.warehouse()
    jobs.ingest_lines(warehouse, extract.landing_lines)
    return jobs.read_ingested_lines(warehouse)


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing, added or reordered columns in landed files before loading them.

    Returns one row per file with a header. Column names are compared ignoring case, quotes and surrounding spaces, and
    reported as comma-separated lists.
    """
    return landing.detect_schema_drift(open_extract(spark, folder).landing_lines)
