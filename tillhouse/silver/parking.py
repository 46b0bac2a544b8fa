"""Handle late-arriving dimensions: park sales with an unknown customer or product, and replay them once resolved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ORDER_FEED
from tillhouse.silver import orders
from tillhouse.sources.feed_folder import HELD_DIR
from tillhouse.sources.receipts import BatchStateStore
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse


def park_and_release(warehouse: Warehouse) -> dict | None:
    """Park early-arriving lines from new order files, and replay resolved parked lines into bronze.

    Run this after the dimension loads and before the order load. It is safe to rerun after a failure at any point.
    Returns the counts of released and waiting lines, or None if both are zero.
    """
    bronze = warehouse.bronze(ORDER_FEED)
    dimensions = warehouse.dimensions()
    parked_table = warehouse.quarantine_table("parked_orders", ORDER_FEED.schema)
    bronze.release_held_by(parked_table)
    batch = BatchStateStore(warehouse, ORDER_FEED).next_batch(warehouse.order_fact())
    new_orders = bronze.read(batch.files if batch else []).dropna(subset="stockcode")

    lines = orders.deduplicate_lines(parked_table.read().unionByName(new_orders))
    validated = orders.with_rejection_reason(
        lines, orders.find_unknown_keys(lines, *dimensions)
    )
    with staged(
        warehouse.spark,
        validated.withColumnRenamed("first_delivered_at", ORDER_FEED.stamp),
    ) as validated:
        waiting = validated.filter(col("reason").startswith("unknown_")).select(
            *parked_table.read().columns
        )
        resolved = lookup_join(
            validated.filter(isnull("reason")),
            parked_table.read(),
            ORDER_FEED.fields,
            "left_semi",
            match_nulls=True,
        )
        counts = {"released": resolved.count(), "waiting": waiting.count()}
        if not any(counts.values()):
            return None
        parked_table.replace(
            waiting, {HELD_DIR: bronze.hold(resolved) if counts["released"] else None}
        )
    bronze.release_held_by(parked_table)
    return counts


def park_early_orders(warehouse: Warehouse, early_lines: DataFrame) -> DataFrame:
    """Park an archive's unresolved `early_lines`, and replay the resolved ones into bronze exactly once.

    Returns the union of the published released and waiting tables.
    """
    waiting_table = warehouse.quarantine_table("waiting_orders")
    released_table = warehouse.silver_table("released_orders")
    bronze = warehouse.bronze(ORDER_FEED)
    bronze.release_held_by(released_table)
    with staged(warehouse.spark, early_lines) as lines:
        resolved = lines.filter(isnotnull("released_on"))
        if released_table.exists:
            resolved = lookup_join(
                resolved,
                released_table.read(),
                ORDER_FEED.fields,
                "left_anti",
                match_nulls=True,
            )
        released_table.append(
            resolved,
            {
                HELD_DIR: bronze.hold(
                    resolved.withColumn(ORDER_FEED.stamp, col("released_on"))
                )
            },
        )
        bronze.release_held_by(released_table)
        waiting_table.replace(lines.filter(isnull("released_on")))
    return released_table.read().unionByName(waiting_table.read())
