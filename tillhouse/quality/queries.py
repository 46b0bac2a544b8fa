"""Entry points that run the data quality monitors and audits on an extract."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.bronze.countries import build_country_reference
from tillhouse.operators.history import audit_history
from tillhouse.quality import countries, fact, feeds
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED
from tillhouse.sources.extract import FEED_TABLES, open_extract


def order_delivery_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the hourly order feed for missing files and for re-sent, late and undated rows.

    Returns one row per hour, with zero counts for a missing file. A row is late if it was invoiced more than two hours
    before its delivery hour.
    """
    return feeds.monitor_deliveries(open_extract(spark, folder).feed(ORDER_FEED))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every field of the three feeds per delivery day to help detect bad deliveries.

    Returns one row per feed, day and field. Only `distinct_values` is approximate.
    """
    extract = open_extract(spark, folder)
    profiles = [
        feeds.profile(extract.feed(feed), feed).select(lit(table).alias("feed"), "*")
        for feed, table in FEED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers and products that account for at least 0.5% of the order feed.

    Returns one row per column and value, counted over the raw rows. These hot keys cause join skew in the loads.
    """
    return feeds.find_heavy_hitters(
        open_extract(spark, folder).feed(ORDER_FEED), ["customerid", "stockcode"]
    )


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List country names in the feed that are not in the reference table, with the closest match as a possible alias.

    Returns one row per name with the affected row and customer counts. `suggestion` is null if no reference name is
    within an edit distance of two.
    """
    extract = open_extract(spark, folder)
    return countries.find_unmatched_countries(
        extract.feed(CUSTOMER_FEED), build_country_reference(extract.country_docs)
    )


def fact_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored order lines per month that violate referential integrity or have a conflicting invoice number.

    Returns one row per month, plus a null month for undated lines. A line is counted under every check it fails.
    """
    extract = open_extract(spark, folder)
    return fact.audit_integrity(
        extract.order_fact, extract.customer_dim, extract.product_dim
    )


def order_quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose quantity is an outlier for the product and likely a data entry error.

    Returns one row per line more than 20 median absolute deviations above the product's median. Products with fewer
    than 20 lines are skipped.
    """
    return fact.find_quantity_outliers(open_extract(spark, folder).order_fact)


def product_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each product's SCD Type 2 history has exactly one open version and no duplicates, overlaps or gaps.

    Returns one row per stock code with a count for each violation type and a `sound` flag for valid histories.
    """
    return audit_history(open_extract(spark, folder).product_dim, "stockcode")


def invoice_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Take a deterministic 1% sample of each month's invoices for manual audit.

    Returns one row per sampled invoice. Multiply by `weight` to estimate monthly totals.
    """
    return fact.sample_invoices(open_extract(spark, folder).order_fact)
