"""Gold load jobs and gold table maintenance jobs.

Each load merges the pending silver batch and publishes the table with a marker identifying that batch. It
returns its row counts, or None if the batch has already been merged.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.bronze.jobs import read_country_reference
from tillhouse.gold import customers, orders, products
from tillhouse.gold.nearby import near, with_key_hashes_of
from tillhouse.operators import history
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from tillhouse.silver.jobs import quarantine_invoice_conflicts
from tillhouse.silver.orders import order_total_aggs
from tillhouse.sources.metering import ObservedDataFrame
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.receipts import LAST_BATCH, BatchStateStore
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Metadata key for the watermark: the date of the last delivery that changed the product history.
LOADED_THROUGH = "loaded_through"
# Metadata key for rolled-back delivery dates, which loads skip until they are redelivered.
ROLLED_BACK = "undone"
# Metadata key set when the product history is known to have no duplicate rows.
DISTINCT = "distinct"


def load_customers(warehouse: Warehouse) -> dict | None:
    """Upsert pending customer deliveries, replaying any dated after a late arrival so the latest takes precedence."""
    table = warehouse.customer_dim()
    batch_store = BatchStateStore(warehouse, CUSTOMER_FEED)
    batch = batch_store.batch_to_merge(table)
    if batch is None:
        return None
    silver_df = warehouse.read_silver(CUSTOMER_FEED)
    if table.exists:
        silver_df = silver_df.filter(
            col("delivery_date") >= lit(min(batch.days, default=None)).cast("date")
        )
    upsert = (
        customers.upsert_changed_customers
        if warehouse.rules.stamp_changes_only
        else customers.upsert_customers
    )
    upserted = ObservedDataFrame(upsert(table.read(), silver_df), rows=count("*"))
    table.replace(upserted.rows, batch.mark)
    return _finalize_load(batch_store, table, upserted.figures())


def load_products(warehouse: Warehouse) -> dict | None:
    """Merge pending deliveries into the product history, including any new columns in their silver headers."""
    table = warehouse.product_dim()
    batch_store = BatchStateStore(warehouse, PRODUCT_FEED)
    batch = batch_store.batch_to_merge(table)
    if batch is None:
        return None
    first_delivery = min(batch.days, default=date.max.isoformat())
    watermark = table.marks.get(LOADED_THROUGH) or first_delivery
    if first_delivery < watermark:
        raise ValueError(
            f"The product history runs through {watermark}. "
            f"Roll it back to the day before {first_delivery}, with a replay, to load that delivery."
        )
    rolled_back_days = [
        day
        for day in table.marks.get(ROLLED_BACK, [])
        if day >= watermark and day not in batch.days
    ]
    days = [
        day
        for day in warehouse.silver_days(PRODUCT_FEED)
        if day >= watermark or not table.exists
    ]
    silver_df = warehouse.read_silver_days(
        PRODUCT_FEED, set(days) - set(rolled_back_days)
    )
    added_count, totals = extend_history(
        table,
        silver_df,
        batch.mark | {ROLLED_BACK: rolled_back_days},
        warehouse.rules.replace_same_day,
    )
    return _finalize_load(batch_store, table, totals, new_versions=added_count)


def load_orders(warehouse: Warehouse) -> dict | None:
    """Merge pending silver orders into the fact table."""
    table = warehouse.order_fact()
    batch_store = BatchStateStore(warehouse, ORDER_FEED)
    batch = batch_store.batch_to_merge(table)
    replace_mode = warehouse.rules.replace_orders
    if batch is None:
        return None
    if table.exists and not replace_mode and batch_store.came_before(batch):
        batch_store.record(replace(batch, merged=True))
        return None
    silver_df = warehouse.read_silver(ORDER_FEED)
    if warehouse.rules.drop_invoice_conflicts:
        silver_df = quarantine_invoice_conflicts(warehouse, silver_df)
    if not (replace_mode or table.exists and table.is_kept_by_month):
        # A new or imported fact table needs a full write anyway, so one shuffle can both sort and merge it.
        estimated_rows = table.count() + batch.counts.get("aggregated", 0)
        fact = ObservedDataFrame(
            orders.pooled(table.read(), orders.as_fact_rows(silver_df), estimated_rows),
            **order_total_aggs(),
        )
        table.replace(fact.rows, batch.mark, ranged=True)
        return _finalize_load(batch_store, table, fact.figures())
    compute_changes = (
        orders.changes_by_replacing if replace_mode else orders.changes_by_pooling
    )
    with (
        staged(table.spark, orders.as_fact_rows(silver_df)) as incoming_df,
        staged(table.spark, find_matching_fact_rows(table, incoming_df)) as existing_df,
        staged(table.spark, compute_changes(existing_df, incoming_df)) as changes,
    ):
        apply_fact_changes(table, existing_df, changes, batch.mark)
    return _finalize_load(batch_store, table)


def _finalize_load(
    batch_store: BatchStateStore,
    table: PublishedTable,
    totals: dict | None = None,
    **counts: int,
) -> dict:
    """Mark the batch as merged and return row counts. Pass the `totals` from a full write to avoid a recount."""
    batch_store.record(
        replace(batch_store.latest, merged=True, gold_totals=totals or {})
    )
    counts["rows"] = totals["rows"] if totals else table.count()
    log.info("Gold %s: %s", table.name, counts)
    return counts


def extend_history(
    product_dim: PublishedTable,
    silver_df: DataFrame,
    metadata: dict,
    replace_same_day: bool = False,
) -> tuple[int, dict]:
    """Publish new product versions from silver, skipping the write if nothing changed.

    Returns the number of new versions and a totals dict, which holds the history's `rows` count if it was written.
    """
    existing_df = product_dim.read()
    last_start = F.max(history.START_COL).cast("string")
    observed_versions = ObservedDataFrame(
        products.compute_new_versions(existing_df, silver_df),
        count=count("*"),
        last_start=last_start,
    )
    with staged(product_dim.spark, observed_versions.rows) as added_df:
        metrics = observed_versions.figures()
        if product_dim.exists and not metrics["count"]:
            return 0, {}
        merged_df = history.add_versions(
            existing_df,
            added_df,
            products.KEY,
            may_repeat=DISTINCT not in product_dim.marks,
        )
        if replace_same_day:
            merged_df = history.drop_replaced_versions(
                merged_df, added_df, products.KEY
            )
        observed_history = ObservedDataFrame(merged_df, rows=count("*"))
        product_dim.replace(
            observed_history.rows,
            metadata | {LOADED_THROUGH: metrics["last_start"], DISTINCT: True},
        )
        return metrics["count"], observed_history.figures()


def find_matching_fact_rows(
    order_fact: PublishedTable, batch_df: DataFrame
) -> DataFrame:
    """Return the fact rows matching the keys in `batch_df`, with their `file`. Rare false positives are harmless.

    Row groups are pruned to those near these keys, except in imported files, whose sort order is unknown.
    """
    fact_df = order_fact.read_with_file()
    return with_key_hashes_of(
        fact_df.filter(near(batch_df)) if order_fact.is_kept_by_month else fact_df,
        batch_df,
    )


def apply_fact_changes(
    order_fact: PublishedTable,
    existing_df: DataFrame,
    changes: DataFrame,
    metadata: dict | None = None,
) -> None:
    """Upsert `changes`, appending new rows and rewriting only the files with a replaced row from `existing_df`.

    An imported fact table is partitioned by month as part of this write.
    """
    # Stage replaced rows separately so Spark knows their size and, if small, avoids shuffling the files' other rows.
    with staged(
        order_fact.spark, orders.replaced_rows(existing_df, changes)
    ) as replaced_df:
        transform = partial(orders.apply_changes, replaced=replaced_df, changes=changes)
        if order_fact.is_kept_by_month:
            counts_by_file = dict(replaced_df.groupBy("file").count().collect())
            order_fact.rewrite_files(
                counts_by_file,
                transform,
                metadata,
                added=changes.count() - sum(counts_by_file.values()),
            )
        else:
            order_fact.replace(transform(order_fact.read()), metadata)


def replace_orders(warehouse: Warehouse, silver_orders: DataFrame) -> DataFrame:
    """Upsert order corrections, replacing matching rows. Returns the fact table with each row's change type."""
    table = warehouse.order_fact()
    if not table.is_kept_by_month:
        table.replace(table.read())
    incoming_df = materialize(orders.as_fact_rows(silver_orders))
    existing_df = materialize(find_matching_fact_rows(table, incoming_df))
    changes = materialize(orders.changes_by_replacing(existing_df, incoming_df))
    apply_fact_changes(table, existing_df, changes)
    written_df, unchanged_df = table.read_written_and_kept()
    return orders.label_changes(written_df, changes).unionByName(
        unchanged_df.withColumn("change", lit("unchanged"))
    )


def import_table(table: PublishedTable, source_dir: str) -> None:
    """Initialize a gold table from external Parquet files, matching columns by name and casting to its schema."""
    if table.exists:
        raise FileExistsError(f"{table.path} has been published before")
    schema = table.read().schema
    source_df = table.spark.read.parquet(source_dir)
    cast_cols = [
        col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    extra_cols = [
        col(name).alias(name.lower())
        for name in source_df.columns
        if name.lower() not in schema.names
    ]
    table.replace(source_df.select(*cast_cols, *extra_cols))


def refresh_customers(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Update stored country codes and regions from the reference data. Returns the rows with their status."""
    table = warehouse.customer_dim()
    refreshed_df = materialize(
        customers.refresh_locations(
            table.read_required(), read_country_reference(warehouse), run_date
        )
    )
    table.replace(refreshed_df.drop("status"))
    return refreshed_df


def publish_country_history(
    warehouse: Warehouse, silver_customers: DataFrame
) -> PublishedTable:
    """Publish each customer's country history, with one row per continuous period in a country."""
    table = warehouse.gold_table("customer_country_history")
    table.replace(customers.build_country_history(silver_customers))
    return table


def repair_products(warehouse: Warehouse) -> PublishedTable:
    """Republish the product history with gaps, overlaps and duplicates removed."""
    table = warehouse.product_dim()
    table.replace(products.repair_history(table.read_required()))
    return table


def roll_back_products(
    warehouse: Warehouse, last_good_day: date, replay: bool = False
) -> PublishedTable:
    """Roll back the product loads after `last_good_day`.

    Rolled-back deliveries are skipped until they are redelivered. With `replay`, the next load reapplies them.
    """
    table = warehouse.product_dim()
    latest_batch = BatchStateStore(warehouse, PRODUCT_FEED).latest
    restored_df = history.roll_back(table.read_required(), products.KEY, last_good_day)
    later_days = {
        day
        for day in warehouse.silver_days(PRODUCT_FEED)
        if day > last_good_day.isoformat()
    }
    loaded_days = (
        later_days if latest_batch.is_in(table) else later_days - set(latest_batch.days)
    )
    rolled_back_days = set(table.marks.get(ROLLED_BACK, []))
    metadata = {
        LOADED_THROUGH: min(
            last_good_day.isoformat(),
            table.marks.get(LOADED_THROUGH) or date.max.isoformat(),
        ),
        ROLLED_BACK: sorted(
            rolled_back_days - later_days if replay else rolled_back_days | loaded_days
        ),
        LAST_BATCH: None,
    }
    table.replace(restored_df, metadata)
    return table


def merge_product_backlog(
    warehouse: Warehouse, cleansed_df: DataFrame, run_date: Column
) -> PublishedTable:
    """Merge a backlog of deliveries grouped by run date. A later run on the same date restates the earlier one."""
    table = warehouse.product_dim()
    table.replace(products.merge_on_run_dates(table.read(), cleansed_df, run_date))
    return table
