"""Shared report helpers for filtering order lines and enriching them with prices and countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnotnull, lit, to_date

from tillhouse.functions.dates import month_start
from tillhouse.gold.customers import get_customer_countries
from tillhouse.gold.products import get_current_prices
from tillhouse.operators.joins import lookup_join


def filter_dated_lines(order_fact: DataFrame) -> DataFrame:
    """Keep lines with a non-null `invoicedate` and add `invoice_day` and `invoice_month`."""
    date_cols = {
        "invoice_day": to_date("invoicedate"),
        "invoice_month": month_start("invoicedate"),
    }
    return order_fact.filter(isnotnull("invoicedate")).withColumns(date_cols)


def join_current_prices(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add `current_price` and the line's `value` at that price, dropping lines without a current price."""
    priced_lines = lookup_join(lines, get_current_prices(product_dim), "stockcode")
    return priced_lines.withColumn("value", col("quantity") * col("current_price"))


def join_customer_country(df: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Add the customer's `country`, dropping rows with an unknown customer."""
    return lookup_join(df, get_customer_countries(customer_dim), "customerid")


def sum_units_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum `quantity` per key. Pre-aggregating before a join reduces a skewed key to a few rows."""
    return lines.groupBy(*keys).agg(F.sum("quantity").alias("quantity"))


def get_invoice_date_range(order_fact: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest invoice dates as literals, so filters on them can be pushed down to the scan."""
    min_date, max_date = order_fact.agg(
        to_date(F.min("invoicedate")), to_date(F.max("invoicedate"))
    ).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def filter_last_months(order_fact: DataFrame, num_months: int) -> DataFrame:
    """Keep lines from the last `num_months` calendar months and add the latest invoice date as `max_date`."""
    _, max_date = get_invoice_date_range(order_fact)
    start_ts = add_months(month_start(max_date), 1 - num_months).cast("timestamp_ntz")
    return order_fact.filter(col("invoicedate") >= start_ts).withColumn(
        "max_date", max_date
    )


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: col(column).cast("double") for column in columns})
