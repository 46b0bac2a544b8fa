"""Reports on product returns. They read the raw order feed because the silver load drops returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import ratio
from tillhouse.functions.text import parse_quantity
from tillhouse.gold.products import get_current_prices
from tillhouse.operators.grouping import max_row_per_key
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.silver.orders import deduplicate_lines, get_known_customers
from tillhouse.sources.scratch import materialize

PURCHASE_KEY = ("stockcode", "customerid")


def movements(lines: DataFrame) -> DataFrame:
    """Sum units `sold` and `returned` per invoice, stock code, customer and timestamp; null if there are none."""
    units = col("units")
    valid_lines = lines.filter(units != 0).dropna(
        subset=["invoiceno", *PURCHASE_KEY, "invoice_ts"]
    )
    return valid_lines.groupBy("invoiceno", *PURCHASE_KEY, "invoice_ts").agg(
        F.sum(when(units > 0, units)).alias("sold"),
        (-F.sum(when(units < 0, units))).alias("returned"),
    )


def _aggregate_returns(stock_movements: DataFrame) -> DataFrame:
    returns = stock_movements.filter(isnotnull("returned"))
    grouped_returns = returns.groupBy(
        "invoiceno", *PURCHASE_KEY, col("invoice_ts").alias("returned_at")
    )
    return grouped_returns.agg(F.sum("returned").alias("returned_units"))


def match_returns(raw_orders: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the product, if any.

    Few purchases are returned, so keys without a return are filtered out before any aggregation or sort.
    """
    return_keys = materialize(
        raw_orders.filter(parse_quantity("quantity") < 0)
        .select(*PURCHASE_KEY)
        .distinct()
    )
    stock_movements = materialize(
        movements(
            deduplicate_lines(
                lookup_join(raw_orders, return_keys, PURCHASE_KEY, "left_semi")
            )
        )
    )
    sales = stock_movements.filter(isnotnull("sold")).select(
        *PURCHASE_KEY,
        col("invoiceno").alias("sale_invoiceno"),
        col("invoice_ts").alias("sold_at"),
        col("sold").alias("sold_units"),
    )
    deduped_sales = max_row_per_key(sales, [*PURCHASE_KEY, "sold_at"], "sale_invoiceno")
    return as_of_join(
        _aggregate_returns(stock_movements),
        deduped_sales,
        PURCHASE_KEY,
        "returned_at",
        "sold_at",
    )


def quick_returns(stock_movements: DataFrame) -> DataFrame:
    """Find returns made within 24 hours of the customer buying the product, with a summary of those sales.

    Each sale is offset by a negative expiry event once 24 hours have passed, so a running total gives the units sold in
    the window before a return. The timeline has at most one row per key and minute, regardless of purchase volume.
    """
    invoice_ts = col("invoice_ts")
    sold = col("sold")
    expiry_events = stock_movements.filter(isnotnull(sold)).select(
        *PURCHASE_KEY,
        (invoice_ts + expr("interval 24 hours 1 minute")).alias("invoice_ts"),
        (-sold).alias("sold"),
    )
    timeline = (
        stock_movements.unionByName(expiry_events, allowMissingColumns=True)
        .groupBy(*PURCHASE_KEY, invoice_ts)
        .agg(
            F.sum(sold).alias("sold"),
            bool_or(sold > 0).alias("has_sale"),
            count("returned").alias("returns"),
        )
    )
    running_window = Window.partitionBy(*PURCHASE_KEY).orderBy(invoice_ts)
    recent_sales = timeline.select(
        *PURCHASE_KEY,
        invoice_ts.alias("returned_at"),
        F.max(when(col("has_sale"), invoice_ts))
        .over(running_window)
        .alias("last_sold_at"),
        F.sum(sold).over(running_window).alias("sold_units"),
        "returns",
    ).filter((col("returns") > 0) & (col("sold_units") > 0))
    return lookup_join(
        _aggregate_returns(stock_movements),
        recent_sales.drop("returns"),
        [*PURCHASE_KEY, "returned_at"],
    )


def compute_net_sales(
    raw_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Compute monthly sales of each current product to known customers, net of their returns in that month."""
    units = col("units").cast("bigint")
    valid_lines = deduplicate_lines(raw_orders).filter(
        (units != 0) & isnotnull("invoice_ts")
    )
    monthly_units = (
        lookup_join(
            valid_lines, get_known_customers(customer_dim), "customerid", "left_semi"
        )
        .groupBy("stockcode", month_start("invoice_ts").alias("invoice_month"))
        .agg(
            F.sum(greatest(units, lit(0))).alias("sold_units"),
            F.sum(greatest(-units, lit(0))).alias("returned_units"),
        )
    )
    sold_units = col("sold_units")
    returned_units = col("returned_units")
    return monthly_units.join(get_current_prices(product_dim), "stockcode").select(
        *monthly_units.columns,
        ((sold_units - returned_units) * col("current_price"))
        .cast("double")
        .alias("net_revenue"),
        ratio(returned_units, sold_units).alias("return_rate"),
    )
