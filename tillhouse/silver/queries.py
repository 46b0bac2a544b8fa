"""Entry points that run the silver jobs on an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.countries import build_country_reference
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from tillhouse.silver import customers, jobs, orders, parking, products
from tillhouse.sources.extract import DIMENSIONS, open_extract
from tillhouse.sources.scratch import materialize


def customer_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse every customer delivery from bronze CSV files into silver CSV files.

    Returns one row per delivery and trimmed id, with its country code and region. If a customer has several countries,
    the one that sorts last is used; if it is not in the country reference, the customer is dropped from that delivery.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=[CUSTOMER_FEED])
    jobs.load_customers(warehouse)
    return warehouse.read_silver(CUSTOMER_FEED)


def product_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse and categorize every product delivery from bronze CSV files into silver CSV files.

    Returns one row per delivery and stock code, with a positive price and a description unique within that delivery.
    Related codes share a `product_code`, and the words they have in common form their `product_category`.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=[PRODUCT_FEED])
    jobs.load_products(warehouse)
    return warehouse.read_silver(PRODUCT_FEED)


def order_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate bronze order files against the stored dimensions and sum their quantities into silver.

    Returns one row per invoice, stock code, raw timestamp and customer. Only sales of a current product to a known
    customer are accepted, and duplicate lines count once. Timestamps remain strings until the gold load.
    """
    warehouse = open_extract(spark, folder).warehouse(
        feeds=[ORDER_FEED], gold=DIMENSIONS
    )
    jobs.load_orders(warehouse)
    return warehouse.read_silver(ORDER_FEED)


def product_silver_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse products, filtering out malformed codes and invalid prices before deduplication.

    Returns one row per delivery and stock code. Unlike in the standard load, a row with an invalid price cannot
    displace a valid row with the same description and then be dropped itself.
    """
    return products.cleanse_products_strictly(
        open_extract(spark, folder).feed(PRODUCT_FEED)
    )


def orders_quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows that each validation stage keeps and removes.

    Returns six rows, from the raw input down to the aggregated silver orders. A spike in `removed` shows which source
    is at fault.
    """
    extract = open_extract(spark, folder)
    unknown_keys = orders.find_unknown_keys(
        extract.feed(ORDER_FEED), extract.customer_dim, extract.product_dim
    )
    return orders.build_quality_funnel(
        orders.validate_and_aggregate(
            extract.feed(ORDER_FEED), materialize(unknown_keys)
        )
    )


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the customer rows that the silver load rejects, each with its reason.

    Returns one row per distinct raw row, with its `copies`. The `reason` is missing_id, missing_country, outranked (by
    a country that sorts later in the same delivery) or unknown_country.
    """
    extract = open_extract(spark, folder)
    return jobs.quarantine_customers(
        extract.warehouse(), extract.feed(CUSTOMER_FEED)
    ).read()


def product_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the product rows that the silver load rejects, each with its reason.

    Returns one row per distinct raw row, with its `copies`. The `reason` is bad_code, missing_price, bad_description,
    description_taken (by a higher stock code), code_repeated or bad_price.
    """
    extract = open_extract(spark, folder)
    return jobs.quarantine_products(
        extract.warehouse(), extract.feed(PRODUCT_FEED)
    ).read()


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the order lines that the silver load rejects, each with its reason.

    Returns one row per distinct line, with its `copies` and first delivery time. The `reason` is unreadable_quantity,
    non_positive_quantity, missing_customer, unknown_customer or unknown_product.
    """
    extract = open_extract(spark, folder)
    return jobs.quarantine_orders(
        extract.warehouse(gold=DIMENSIONS), extract.feed(ORDER_FEED)
    ).read()


def orders_without_invoice_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine silver orders whose invoice number has several customers, and return the rest.

    The correct customer is unknown, so the whole invoice is quarantined. Orders without an invoice number are kept.
    """
    extract = open_extract(spark, folder)
    silver_orders = orders.cleanse_orders(
        extract.feed(ORDER_FEED), extract.customer_dim, extract.product_dim
    )
    return jobs.quarantine_invoice_conflicts(extract.warehouse(), silver_orders)


def late_dimension_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Park sales that arrived before their customer or product, and release them once both are known.

    Returns one row per parked line. `waiting_for` says which dimensions were missing on arrival, and `released_on` is
    null while the line is still unresolved.
    """
    extract = open_extract(spark, folder)
    early_lines = orders.find_early_lines(
        orders.deduplicate_lines(
            orders.filter_early_candidates(
                extract.feed(ORDER_FEED), extract.customer_dim, extract.product_dim
            )
        ),
        extract.customer_dim,
        extract.product_dim,
        customers.cleanse_customers(
            extract.feed(CUSTOMER_FEED), build_country_reference(extract.country_docs)
        ),
        products.cleanse_products(extract.feed(PRODUCT_FEED)),
    )
    return parking.park_early_orders(extract.warehouse(), early_lines)
