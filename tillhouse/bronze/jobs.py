"""Jobs that ingest external files into the warehouse."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from tillhouse.bronze.countries import build_country_reference
from tillhouse.bronze.landing import LINE_COLUMNS, VALUE_COLUMNS, parse_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import FEEDS, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.country_documents import read_country_documents
from tillhouse.sources.feed_folder import HELD_DIR
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_NAMES = tuple(feed.name for feed in FEEDS)
OTHER_FEEDS = "other"


def read_country_reference(warehouse: Warehouse) -> DataFrame:
    """Build the country reference directly from the country service's documents."""
    return build_country_reference(
        read_country_documents(warehouse.spark, warehouse.layers.countries)
    )


def load_countries(warehouse: Warehouse) -> PublishedTable:
    """Publish the country reference as a silver table."""
    table = warehouse.silver_table("countries")
    table.replace(read_country_reference(warehouse))
    return table


def ingested_table(warehouse: Warehouse, feed_name: str) -> PublishedTable:
    """Return the table of a feed's well-formed lines, stored as strings with their source file and line number."""
    return PublishedTable(
        warehouse.spark, f"{warehouse.layers.bronze}/ingested/{feed_name}"
    )


def malformed_table(warehouse: Warehouse) -> PublishedTable:
    """Return the quarantine table of malformed lines and their raw text."""
    return warehouse.quarantine_table("malformed_lines")


def rejected_files_table(warehouse: Warehouse) -> PublishedTable:
    """Return the quarantine table of landed files rejected for a missing delivery date or an unknown feed."""
    return warehouse.quarantine_table(
        "set_aside_files", "file_name string, feed string, lines bigint"
    )


def deliver_lines(
    warehouse: Warehouse, landing_lines: DataFrame, delivery_date: Column
) -> dict:
    """Ingest landed files and queue their new, well-formed lines for the next silver loads under `delivery_date`.

    Returns the total counts of malformed lines and rejected files in quarantine after the run.
    """
    ingest_lines(warehouse, landing_lines, delivery_date)
    rejected_lines = landing_lines.filter(
        isnull(delivery_date) | ~col("feed").isin(*FEED_NAMES)
    )
    rejected_files = rejected_lines.groupBy("file_name", "feed").agg(
        count("*").alias("lines")
    )
    table = rejected_files_table(warehouse)
    table.append(lookup_join(rejected_files, table.read(), "file_name", "left_anti"))
    counts = {
        "malformed_lines": malformed_table(warehouse).count(),
        "files_set_aside": table.count(),
    }
    log.info("Quarantine of landed files: %s", counts)
    return counts


def ingest_lines(
    warehouse: Warehouse, landing_lines: DataFrame, delivery_date: Column | None = None
) -> None:
    """Append well-formed lines to their feed's raw string table and quarantine malformed lines.

    Each table skips files it has already ingested, so the job is idempotent and safe to retry after a partial
    failure. New lines with a `delivery_date` are also published as a delivery for that date, exactly once.
    """

    def append_new_lines(
        table: PublishedTable, lines: DataFrame, feed: Feed | None = None
    ) -> None:
        if table.exists:
            lines = lookup_join(
                lines,
                table.read().select("file_name").distinct(),
                "file_name",
                "left_anti",
            )
        if feed is None or delivery_date is None:
            table.append(lines)
            return
        bronze = warehouse.bronze(feed)
        bronze.release_held_by(table)
        table.append(
            lines,
            {
                HELD_DIR: bronze.hold(
                    lines.withColumn(feed.stamp, delivery_date).dropna(
                        subset=feed.stamp
                    )
                )
            },
        )
        bronze.release_held_by(table)

    is_malformed = col("malformed")
    feed_col = col("feed")
    parsed = parse_lines(landing_lines).withColumn(
        "line_text", when(is_malformed, col("line_text"))
    )
    with staged(warehouse.spark, parsed) as lines:
        well_formed = lines.filter(~is_malformed).select(*LINE_COLUMNS, *VALUE_COLUMNS)
        writes = [
            *[
                (
                    ingested_table(warehouse, feed.name),
                    well_formed.filter(feed_col == feed.name),
                    feed,
                )
                for feed in FEEDS
            ],
            (
                ingested_table(warehouse, OTHER_FEEDS),
                well_formed.filter(~feed_col.isin(*FEED_NAMES)),
            ),
            (
                malformed_table(warehouse),
                lines.filter(is_malformed).select(*LINE_COLUMNS, "line_text"),
            ),
        ]
        run_concurrently(
            warehouse.spark,
            [partial(append_new_lines, *write_args) for write_args in writes],
        )


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return the union of all ingested lines from the feed tables and the quarantine table."""
    feed_dfs = [
        ingested_table(warehouse, name).read() for name in (*FEED_NAMES, OTHER_FEEDS)
    ]
    well_formed = reduce(DataFrame.unionByName, feed_dfs).withColumn(
        "malformed", lit(False)
    )
    malformed = malformed_table(warehouse).read().withColumn("malformed", lit(True))
    lines = well_formed.unionByName(malformed, allowMissingColumns=True)
    return lines.select(*LINE_COLUMNS, "malformed", *VALUE_COLUMNS)
