"""Streams that append each alert exactly once to an alert table. Input deliveries must arrive in order."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import ratio
from tillhouse.gold.nearby import near
from tillhouse.gold.products import get_current_prices
from tillhouse.operators.grouping import min_row_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ORDER_FEED, PRODUCT_FEED
from tillhouse.silver.products import cleanse_products
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import Batch, each_batch

INVOICE_CONFLICTS_SCHEMA = (
    "invoiceno string, first_customerid string, second_customerid string, "
    "first_seen_at timestamp_ntz, detected_at timestamp_ntz"
)


def invoice_conflicts_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table("invoice_conflict_alerts", INVOICE_CONFLICTS_SCHEMA)


def price_drops_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table("price_drop_alerts")


def alert_on_invoice_conflicts(warehouse: Warehouse) -> DataStreamWriter:
    """Alert when an invoice number first appears with a second customer. A silver table stores its first customer."""

    def get_first_seen(lines: DataFrame) -> DataFrame:
        valid_lines = lines.dropna(subset=["invoiceno", "customerid"])
        return valid_lines.groupBy("invoiceno", "customerid").agg(
            F.min("delivered_at").alias("seen_at")
        )

    def process_batch(batch: Batch) -> None:
        in_range = near(batch.rows)
        owners = warehouse.silver_table(
            "invoice_owners", batch.rows.schema, sort_by=("invoiceno",)
        )
        earliest = min_row_per_key(batch.rows, ["invoiceno"], "seen_at")
        batch.append_to(
            owners,
            earliest.join(owners.read().filter(in_range), "invoiceno", "left_anti"),
        )

        first_seen = (
            owners.read()
            .filter(in_range)
            .toDF("invoiceno", "first_customerid", "first_seen_at")
        )
        incoming = batch.rows.toDF("invoiceno", "second_customerid", "detected_at")
        conflicts = lookup_join(
            incoming,
            first_seen,
            "invoiceno",
            where=col("first_customerid") != col("second_customerid"),
        )
        alerts = invoice_conflicts_table(warehouse)
        existing = alerts.read()
        new_alerts = min_row_per_key(conflicts, ["invoiceno"], "detected_at").join(
            existing, "invoiceno", "left_anti"
        )
        batch.append_to(alerts, new_alerts.select(*existing.columns))

    return each_batch(
        warehouse,
        "invoice_conflicts",
        warehouse.bronze(ORDER_FEED).stream(),
        process_batch,
        prepare=get_first_seen,
    )


def alert_on_price_drops(
    warehouse: Warehouse, min_drop: Decimal = Decimal("0.2")
) -> DataStreamWriter:
    """Alert when a product's price drops by at least the fraction `min_drop` of its previous price.

    A silver table stores each product's latest price. It is seeded from the dimension's current prices.
    """

    def process_batch(batch: Batch) -> None:
        last_prices = warehouse.silver_table("last_prices")
        if batch.is_in(last_prices):
            return
        stored_prices = (
            last_prices.read()
            if last_prices.exists
            else get_current_prices(warehouse.product_dim().read())
        )
        previous_price = lag("unitprice").over(
            Window.partitionBy("stockcode").orderBy("delivery_date")
        )
        price_changes = batch.rows.join(stored_prices, "stockcode", "left").select(
            "stockcode",
            "delivery_date",
            coalesce(previous_price, "current_price").alias("old_price"),
            col("unitprice").alias("new_price"),
        )
        drop = col("old_price") - col("new_price")
        alerts = price_changes.filter(drop >= col("old_price") * lit(min_drop))
        # Write alerts first: they cannot be recomputed once the stored prices have been updated.
        batch.append_to(
            price_drops_table(warehouse),
            alerts.withColumn("drop_share", ratio(drop, col("old_price"))),
        )

        latest = batch.rows.groupBy("stockcode").agg(
            max_by("unitprice", "delivery_date").alias("current_price")
        )
        last_prices.replace(
            stored_prices.join(latest, "stockcode", "left_anti").unionByName(latest),
            batch.mark,
        )

    return each_batch(
        warehouse,
        "price_drops",
        warehouse.bronze(PRODUCT_FEED).stream(),
        process_batch,
        prepare=cleanse_products,
    )
