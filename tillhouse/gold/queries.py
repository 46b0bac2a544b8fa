"""Queries that run the gold jobs against an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, next_day

from tillhouse.bronze.countries import build_country_reference
from tillhouse.functions.dates import hour_start
from tillhouse.gold import customers, jobs, products
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from tillhouse.silver import jobs as silver_jobs
from tillhouse.silver.categories import find_common_words, with_product_code
from tillhouse.silver.customers import cleanse_customers
from tillhouse.silver.orders import cleanse_orders
from tillhouse.silver.products import cleanse_products
from tillhouse.sources.extract import GOLD_TABLES, Extract, open_extract
from tillhouse.sources.scratch import materialize


def _silver_customers(extract: Extract) -> DataFrame:
    return cleanse_customers(
        extract.feed(CUSTOMER_FEED), build_country_reference(extract.country_docs)
    )


def _silver_orders(extract: Extract) -> DataFrame:
    return cleanse_orders(
        extract.feed(ORDER_FEED), extract.customer_dim, extract.product_dim
    )


def customer_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer deliveries through silver and upsert them into the existing dimension.

    Returns the full dimension, one row per customer. Each incoming customer gets its latest country, with that
    delivery's date as `record_update_date`. Customers are never deleted.
    """
    warehouse = open_extract(spark, folder).warehouse(
        feeds=[CUSTOMER_FEED], gold=["customer_dim"]
    )
    silver_jobs.load_customers(warehouse)
    jobs.load_customers(warehouse)
    return warehouse.customer_dim().read()


def product_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product deliveries through silver and merge them into the existing history.

    Returns all versions. A version that differs from an incoming row is closed on the delivery date, and the row opens
    a new one. Existing versions get null `product_code` and `product_category`, so a stock code's first delivery always
    counts as a change.
    """
    warehouse = open_extract(spark, folder).warehouse(
        feeds=[PRODUCT_FEED], gold=["product_dim"]
    )
    silver_jobs.load_products(warehouse)
    counts = jobs.load_products(warehouse)
    versions_df = warehouse.product_dim().read()
    # A load with no changes skips the write, so the existing rows still have the legacy schema.
    return (
        versions_df
        if counts["new_versions"]
        else products.upgrade_legacy_schema(versions_df)
    )


def order_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order files through silver and merge them into the existing fact table.

    Returns the full fact table, one row per invoice, stock code and customer, with the total quantity and latest
    timestamp of its distinct rows. Unparseable timestamps are null.
    """
    warehouse = open_extract(spark, folder).warehouse(
        feeds=[ORDER_FEED], gold=GOLD_TABLES
    )
    silver_jobs.load_orders(warehouse)
    jobs.load_orders(warehouse)
    return warehouse.order_fact().read()


def customer_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the customer dimension from the deliveries, with no existing gold table.

    Returns one row per customer with its latest country and its first and last delivery dates.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=[CUSTOMER_FEED])
    silver_jobs.load_customers(warehouse)
    jobs.load_customers(warehouse)
    return warehouse.customer_dim().read()


def product_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the product history from the deliveries, with no existing gold table.

    Returns one row per version. Every stock code has exactly one open version and no gaps.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=[PRODUCT_FEED])
    silver_jobs.load_products(warehouse)
    jobs.load_products(warehouse)
    return warehouse.product_dim().read()


def order_fact_replace_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders, replacing matching rows and rewriting only the affected month partitions.

    Intended for sources that correct an order line by resending it. Returns the full fact table, with each row
    labelled inserted, updated or unchanged.
    """
    extract = open_extract(spark, folder)
    return jobs.replace_orders(
        extract.warehouse(gold=["order_fact"]), _silver_orders(extract)
    )


def customer_upsert_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers, advancing the update date only when a delivery changes a value.

    Returns the full dimension. Incremental consumers that filter on `record_update_date` then skip customers that
    were redelivered unchanged.
    """
    extract = open_extract(spark, folder)
    table = extract.warehouse(gold=["customer_dim"]).customer_dim()
    table.replace(
        customers.upsert_changed_customers(table.read(), _silver_customers(extract))
    )
    return table.read()


def customer_reference_refresh(
    spark: SparkSession, folder: str, run_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Correct stored country codes and regions from the country reference data.

    Returns the full dimension with a `status`: refreshed (and stamped with `run_date`), unchanged, or unlisted if the
    country is no longer in the reference data.
    """
    return jobs.refresh_customers(
        open_extract(spark, folder).warehouse(gold=["customer_dim"]), run_date
    )


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each customer's country history from the deliveries.

    Returns one row per customer and period. A period ends at the first delivery with a different country, and the
    latest period is open.
    """
    extract = open_extract(spark, folder)
    return jobs.publish_country_history(
        extract.warehouse(), _silver_customers(extract)
    ).read()


def customer_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which incoming customers are new, have moved, have a new country code or region, or are unchanged.

    Returns one row per incoming customer. Nothing is written.
    """
    extract = open_extract(spark, folder)
    return customers.compute_change_set(
        extract.customer_dim, _silver_customers(extract)
    )


def product_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what the latest product delivery would change in the existing dimension.

    Returns one row per stock code whose incoming row matches none of its open versions. `change` is new, price,
    description or both. Nothing is written.
    """
    extract = open_extract(spark, folder)
    feed_df = extract.feed(PRODUCT_FEED)
    latest_df = feed_df.filter(
        col("delivery_date") == feed_df.select(F.max("delivery_date")).scalar()
    )
    return products.change_set(extract.product_dim, cleanse_products(latest_df))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current catalog, deduplicated to one row per stock code.

    If several versions are open, the cheapest is kept. Reports use its price as the current price to value orders.
    """
    return products.current_products(open_extract(spark, folder).product_dim)


def product_category_words(spark: SparkSession, folder: str) -> DataFrame:
    """List the words shared by all current products of a product code, which make up its category.

    Returns one row per product code and word. A code missing from the result has no category beyond its descriptions.
    """
    catalog_df = with_product_code(
        products.current_products(open_extract(spark, folder).product_dim)
    )
    return find_common_words(catalog_df, ["product_code"]).drop("place")


def product_catalog_as_of(
    spark: SparkSession, folder: str, day: date = date(2023, 6, 30)
) -> DataFrame:
    """Return the catalog as of a past date, along with current prices.

    Returns one row per stock code with a version effective on `day`. `current_price` is null for products that have
    since been closed.
    """
    return products.get_catalog_as_of(open_extract(spark, folder).product_dim, day)


def product_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored product history without gaps, overlaps or multiple open versions.

    Publishes and returns the new history. Every version ends where the next starts, and consecutive versions with
    identical values are merged.
    """
    return jobs.repair_products(
        open_extract(spark, folder).warehouse(gold=["product_dim"])
    ).read()


def product_history_rollback(
    spark: SparkSession, folder: str, last_good_day: date = date(2023, 12, 26)
) -> DataFrame:
    """Roll back the product loads after `last_good_day`.

    Publishes and returns the history without the later versions. The versions they superseded are reopened.
    """
    return jobs.roll_back_products(
        open_extract(spark, folder).warehouse(gold=["product_dim"]), last_good_day
    ).read()


def product_same_day_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with weekly run dates: all earlier deliveries in a first run, then the latest in a second.

    Returns the history of descriptions and prices, built from scratch. Deliveries take effect on their week's Sunday,
    and only the latest per stock code is kept, so no two versions of a code share a start date.
    """
    extract = open_extract(spark, folder)
    warehouse = extract.warehouse()
    cleansed_df = materialize(cleanse_products(extract.feed(PRODUCT_FEED)))
    is_latest = (
        col("delivery_date") == cleansed_df.select(F.max("delivery_date")).scalar()
    )
    week_end_date = next_day(date_sub("delivery_date", 1), "Sunday")
    jobs.merge_product_backlog(warehouse, cleansed_df.filter(~is_latest), week_end_date)
    return jobs.merge_product_backlog(
        warehouse, cleansed_df.filter(is_latest), week_end_date
    ).read()
