"""Silver load jobs, and quarantine jobs for the rows they reject.

Each load processes the bronze files that have not been loaded into gold yet. It returns its row counts, or None if
there is nothing to process. Any malformed rows are quarantined and counted under `malformed`.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from tillhouse.bronze.jobs import read_country_reference
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    SILVER_ORDERS,
    Feed,
)
from tillhouse.silver import orders
from tillhouse.silver.categories import categorize
from tillhouse.silver.customers import cleanse_customers, get_rejected_customers
from tillhouse.silver.products import (
    cleanse_products,
    cleanse_products_strictly,
    get_rejected_products,
)
from tillhouse.sources.csv_files import GZIP_OPTIONS, write_csv, write_csv_deliveries
from tillhouse.sources.feed_folder import filter_well_formed
from tillhouse.sources.files import to_relative_names
from tillhouse.sources.metering import ObservedDataFrame
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.receipts import BatchState, BatchStateStore
from tillhouse.sources.scratch import materialize, materialize_and_measure
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED_ROWS_SCHEMA = "file string, line_text string, copies bigint"


def load_customers(warehouse: Warehouse) -> dict | None:
    """Cleanse the new customer deliveries and add country codes and regions."""

    def to_silver(delivered: DataFrame) -> DataFrame:
        return cleanse_customers(
            delivered,
            read_country_reference(warehouse),
            warehouse.rules.customer_id_pattern,
        )

    return _load_deliveries(
        warehouse, CUSTOMER_FEED, warehouse.customer_dim(), to_silver
    )


def load_products(
    warehouse: Warehouse, further: Mapping[str, Column] | None = None
) -> dict | None:
    """Cleanse the new product deliveries and derive product codes, categories and any extra columns in `further`."""
    cleanse = (
        cleanse_products_strictly
        if warehouse.rules.strict_products
        else cleanse_products
    )

    def to_silver(delivered: DataFrame) -> DataFrame:
        return categorize(cleanse(delivered), within=["delivery_date"]).withColumns(
            dict(further or {})
        )

    return _load_deliveries(warehouse, PRODUCT_FEED, warehouse.product_dim(), to_silver)


def load_orders(warehouse: Warehouse) -> dict | None:
    """Validate the new order files against the gold dimensions and load them into silver as one batch."""
    dimensions = warehouse.dimensions()
    state_store = BatchStateStore(warehouse, ORDER_FEED)
    batch = state_store.next_batch(warehouse.order_fact())
    if batch is None:
        return None
    bronze_rows = warehouse.bronze(ORDER_FEED).scan(batch.files)
    observed_bronze = ObservedDataFrame(bronze_rows, malformed=count("malformed"))
    unknown_keys = materialize(
        orders.find_unknown_keys(filter_well_formed(observed_bronze.rows), *dimensions)
    )
    malformed_counts = (
        quarantine_malformed(warehouse, ORDER_FEED, bronze_rows)
        if observed_bronze.figures()["malformed"]
        else {}
    )
    # Collect the metrics in the write stage, because an upstream stage would double-count if Spark retried it.
    validated = ObservedDataFrame(
        orders.validate_and_aggregate(filter_well_formed(bronze_rows), unknown_keys),
        **orders.stage_count_aggs(),
    )
    silver = _observe_digest(
        validated.rows.filter(isnull("reason")).select(*ORDER_FEED.fields),
        **orders.order_total_aggs(),
    )

    state_store.record(batch)
    write_csv(silver.rows, warehouse.silver_path(ORDER_FEED), **GZIP_OPTIONS)
    totals = silver.figures()
    digest = totals.pop("digest")
    return _finalize_batch(
        state_store,
        replace(
            batch,
            counts=malformed_counts | validated.figures(),
            digest=digest,
            silver_totals=totals,
        ),
    )


def _load_deliveries(
    warehouse: Warehouse,
    feed: Feed,
    gold_table: PublishedTable,
    to_silver: Callable[[DataFrame], DataFrame],
) -> dict | None:
    state_store = BatchStateStore(warehouse, feed)
    batch = state_store.next_batch(gold_table)
    if batch is None:
        return None
    bronze = warehouse.bronze(feed)
    bronze_rows = bronze.scan(batch.files)
    delivery_dates = collect_set(when(isnull("malformed"), col(feed.stamp))).cast(
        "array<string>"
    )
    file_stats = (
        bronze_rows.groupBy("file")
        .agg(delivery_dates.alias("days"), count("malformed").alias("malformed"))
        .collect()
    )
    file_names = to_relative_names(
        warehouse.spark, bronze.path, [row.file for row in file_stats]
    )
    batch = replace(
        batch,
        file_days={
            name: row.days for name, row in zip(file_names, file_stats, strict=True)
        },
    )
    malformed_counts = (
        quarantine_malformed(warehouse, feed, bronze_rows)
        if any(row.malformed for row in file_stats)
        else {}
    )

    # A new file may cover a date already in silver. Each date must be cleansed in full, so reread its earlier files.
    delivered = filter_well_formed(bronze_rows)
    for overlapping_dates, earlier_files in state_store.earlier_files(
        batch.days
    ).items():
        earlier_rows = replace(bronze, delivered=overlapping_dates[0]).read(
            earlier_files
        )
        delivered = delivered.union(
            earlier_rows.filter(col(feed.stamp).isin(*overlapping_dates))
        )
    cleansed = ObservedDataFrame(
        to_silver(delivered).hint("rebalance", feed.stamp), rows=count("*")
    )
    silver = _observe_digest(cleansed.rows)

    state_store.record(batch)
    write_csv_deliveries(
        silver.rows,
        warehouse.silver_path(feed),
        set(batch.days) & set(warehouse.silver_days(feed)),
    )
    return _finalize_batch(
        state_store,
        replace(
            batch, counts=malformed_counts | cleansed.figures(), **silver.figures()
        ),
    )


def _observe_digest(df: DataFrame, **further: Column) -> ObservedDataFrame:
    """Observe an order-independent `digest` of the rows, which identifies a batch regardless of file names."""
    digest = concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*df.columns))))
    return ObservedDataFrame(df, digest=digest, **further)


def _finalize_batch(state_store: BatchStateStore, batch: BatchState) -> dict:
    state_store.record(batch)
    log.info("Silver %s: %s", state_store.feed.name, batch.counts)
    return batch.counts


def malformed_rows_table(warehouse: Warehouse, feed: Feed) -> PublishedTable:
    return warehouse.quarantine_table(f"malformed_{feed.name}", MALFORMED_ROWS_SCHEMA)


def quarantine_malformed(
    warehouse: Warehouse, feed: Feed, bronze_rows: DataFrame
) -> dict:
    """Idempotently append malformed bronze rows to the feed's quarantine table and return their count, if any."""
    malformed_groups = bronze_rows.filter(isnotnull("malformed")).groupBy(
        "file", col("malformed").alias("line_text")
    )
    malformed_rows, counts = materialize_and_measure(
        malformed_groups.agg(count("*").alias("copies")), malformed=F.sum("copies")
    )
    if not counts["malformed"]:
        return {}
    table = malformed_rows_table(warehouse, feed)
    table.append(
        lookup_join(malformed_rows, table.read(), ["file", "line_text"], "left_anti")
    )
    log.warning(
        "%d malformed rows of the %s feed are in %s",
        counts["malformed"],
        feed.name,
        table.path,
    )
    return counts


def quarantine_customers(warehouse: Warehouse, delivered: DataFrame) -> PublishedTable:
    """Overwrite the customer quarantine table with the rows that the silver load rejects."""
    table = warehouse.quarantine_table(CUSTOMER_FEED.name)
    table.replace(get_rejected_customers(delivered, read_country_reference(warehouse)))
    return table


def quarantine_products(warehouse: Warehouse, delivered: DataFrame) -> PublishedTable:
    """Overwrite the product quarantine table with the rows that the silver load rejects."""
    table = warehouse.quarantine_table(PRODUCT_FEED.name)
    table.replace(get_rejected_products(delivered))
    return table


def quarantine_orders(warehouse: Warehouse, delivered: DataFrame) -> PublishedTable:
    """Overwrite the order quarantine table with the lines that the silver load rejects."""
    unknown_keys = materialize(
        orders.find_unknown_keys(delivered, *warehouse.dimensions())
    )
    with_reason = orders.with_rejection_reason(
        orders.deduplicate_lines(delivered), unknown_keys
    )
    table = warehouse.quarantine_table(ORDER_FEED.name)
    table.replace(orders.get_rejected_lines(with_reason))
    return table


def quarantine_invoice_conflicts(
    warehouse: Warehouse, silver_orders: DataFrame
) -> DataFrame:
    """Idempotently quarantine orders whose invoice has multiple customers, and return the remaining orders."""
    flagged_orders = orders.flag_invoice_conflicts(materialize(silver_orders))
    conflicting_orders = flagged_orders.filter("conflicting").drop("conflicting")
    table = warehouse.quarantine_table("invoice_conflicts", SILVER_ORDERS)
    table.append(
        lookup_join(
            conflicting_orders,
            table.read(),
            ORDER_FEED.fields,
            "left_anti",
            match_nulls=True,
        )
    )
    return flagged_orders.filter(~col("conflicting")).drop("conflicting")
