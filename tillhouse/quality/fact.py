"""Data quality audits for the order fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.gold.prices import PriceLookup
from tillhouse.gold.products import get_current_prices
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import ORDER_KEY
from tillhouse.silver.orders import flag_invoice_conflicts, get_known_customers
from tillhouse.sources.scratch import materialize


def audit_integrity(
    order_fact: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Count lines per month with a missing invoice number, customer or product version, or an invoice conflict."""
    customers = get_known_customers(customer_dim).withColumn("is_customer", lit(True))
    lines = lookup_join(
        flag_invoice_conflicts(order_fact), customers, "customerid", "left"
    )
    lines = lookup_join(lines, get_current_prices(product_dim), "stockcode", "left")
    lines = PriceLookup(product_dim).priced_on(lines, to_date("invoicedate"), "left")
    return lines.groupBy(month_start("invoicedate").alias("invoice_month")).agg(
        count("*").alias("line_count"),
        count_if(isnull("invoiceno")).alias("missing_invoice"),
        count_if(isnull("is_customer")).alias("unknown_customer"),
        count_if(isnull("current_price")).alias("no_current_product"),
        count_if(isnull("unitprice")).alias("no_version_at_sale"),
        count_if("conflicting").alias("conflicting_invoice"),
    )


def find_quantity_outliers(
    order_fact: DataFrame, min_lines: int = 20, mad_multiplier: int = 20
) -> DataFrame:
    """Return lines whose quantity is more than `mad_multiplier` MADs above the product's median.

    The median and the median absolute deviation (MAD) are exact. Both are computed from a histogram, so even a
    high-volume product needs only one row per distinct quantity.
    """
    quantity = col("quantity").cast("decimal(19,0)")
    histogram = order_fact.groupBy("stockcode", "quantity").count()
    with_totals = histogram.withColumn(
        "lines", F.sum("count").over(Window.partitionBy("stockcode"))
    )
    with_median = _with_median(
        with_totals.filter(col("lines") >= min_lines), quantity, "median_quantity"
    )
    with_mad = _with_median(
        with_median, F.abs(quantity - col("median_quantity")), "median_deviation"
    )
    threshold = col("median_quantity") + mad_multiplier * greatest(
        "median_deviation", lit(1)
    )
    outliers = with_mad.filter(quantity > threshold).select(
        "stockcode",
        "quantity",
        col("median_quantity").cast("double"),
        col("median_deviation").cast("double"),
    )
    return lookup_join(
        order_fact.select(*ORDER_KEY, "quantity"),
        materialize(outliers),
        ["stockcode", "quantity"],
    )


def _with_median(histogram: DataFrame, value: Column, output_col: str) -> DataFrame:
    window = Window.partitionBy("stockcode")
    cumulative = histogram.withColumn(
        "twice_through", 2 * F.sum("count").over(window.orderBy(value))
    )
    lower = F.min(when(col("twice_through") >= col("lines"), value)).over(window)
    upper = F.min(when(col("twice_through") > col("lines"), value)).over(window)
    return cumulative.withColumn(output_col, (lower + upper) / 2).drop("twice_through")


def sample_invoices(
    order_fact: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of 1/`one_in_n` of each month's invoices, rounded up.

    `weight` scales the sample up to the full month. Selection is based on a hash of the invoice number, so it is
    independent of row order and partitioning.
    """
    invoices = (
        order_fact.filter(isnotnull("invoiceno"))
        .groupBy("invoiceno")
        .agg(
            month_start(F.max("invoicedate")).alias("invoice_month"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
        )
        .filter(isnotnull("invoice_month"))
    )
    ranked = with_running_totals(
        invoices,
        [xxhash64(lit(seed), "invoiceno"), "invoiceno"],
        ["invoice_month"],
        place=lit(1),
    )
    sample_size = ceil(col("place_total") / one_in_n)
    weight = col("place_total") / sample_size
    return ranked.filter(col("place") <= sample_size).select(
        *invoices.columns, weight.alias("weight")
    )
