"""Product sales reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import ratio
from tillhouse.gold.products import get_current_prices, current_products
from tillhouse.operators.ranking import with_running_totals, filter_top_ranks
from tillhouse.reports.sales import (
    cast_to_double,
    join_current_prices,
    filter_dated_lines,
    filter_last_months,
    sum_units_by,
    join_customer_country,
)
from tillhouse.silver.categories import categorize

# A product is assigned the first class whose threshold exceeds the revenue share (%) of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# 2^14 HyperLogLog registers: a sketch takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14


def compute_category_revenue(
    order_fact: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Compute the product count, units sold and revenue at current prices per product code and category."""
    products = categorize(current_products(product_dim))
    sales = products.join(
        sum_units_by(order_fact, "stockcode"), "stockcode", "left"
    ).fillna({"quantity": 0})
    return sales.groupBy("product_code", "product_category").agg(
        count("*").alias("products"),
        F.sum("quantity").alias("units"),
        F.sum(col("quantity") * col("unitprice")).cast("double").alias("revenue"),
    )


def rank_top_products_per_country(
    order_fact: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    ranks: int = 3,
) -> DataFrame:
    """Return the top products by revenue at current prices for each country and month, including ties."""
    sales = sum_units_by(
        join_customer_country(filter_dated_lines(order_fact), customer_dim),
        "country",
        "invoice_month",
        "stockcode",
    )
    priced_sales = join_current_prices(sales, product_dim).drop("current_price")
    revenue = priced_sales.withColumnsRenamed({"quantity": "units", "value": "revenue"})
    return cast_to_double(
        filter_top_ranks(
            revenue, "revenue", ranks, within=["country", "invoice_month"]
        ),
        "revenue",
    )


def compute_last_month_product_sales(order_fact: DataFrame) -> DataFrame:
    """Compare each product's latest month-to-date sales with the same days of the previous month."""
    lines = filter_dated_lines(filter_last_months(order_fact, 2))
    is_current_period = col("invoice_month") == month_start("max_date")
    is_previous_period = ~is_current_period & (
        dayofmonth("invoice_day") <= dayofmonth("max_date")
    )
    totals = (
        lines.filter(is_current_period | is_previous_period)
        .groupBy("stockcode", "max_date")
        .agg(
            F.sum(when(is_current_period, col("quantity")).otherwise(0)).alias("units"),
            F.sum(when(is_previous_period, col("quantity")).otherwise(0)).alias(
                "previous_units"
            ),
            count_distinct(when(is_current_period, col("customerid"))).alias(
                "customers"
            ),
        )
    )
    return totals.withColumn(
        "growth", ratio(col("units") - col("previous_units"), col("previous_units"))
    )


def assign_abc_classes(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Rank all current products by revenue and assign ABC classes by the revenue share of higher-ranked products."""
    sales = get_current_prices(product_dim).join(
        sum_units_by(order_fact, "stockcode"), "stockcode", "left"
    )
    revenue = coalesce("quantity", lit(0)) * col("current_price")
    ranked = with_running_totals(
        sales.select("stockcode", revenue.alias("revenue")),
        [desc("revenue"), "stockcode"],
        position=lit(1),
        through=col("revenue"),
    )
    preceding_revenue = col("through") - col("revenue")
    total = col("through_total")
    classes = [
        when(preceding_revenue * 100 < total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "stockcode",
        col("revenue").cast("double"),
        "position",
        ratio(col("through"), total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def buyer_summaries(order_fact: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of `buyers` per stock code and month."""
    # Hash the customer ID first: sketches ignore empty strings, which are valid IDs.
    sketch = hll_sketch_agg(xxhash64("customerid"), SKETCH_BITS)
    by_product_month = filter_dated_lines(order_fact).groupBy(
        "stockcode", "invoice_month"
    )
    return by_product_month.agg(count("*").alias("line_count"), sketch.alias("buyers"))


def active_customers(summaries: DataFrame, months: int = 3) -> DataFrame:
    """Estimate distinct buyers per stock code for each month and for the trailing `months` window that includes it."""
    window = (
        Window.partitionBy("stockcode")
        .orderBy(month_index("invoice_month"))
        .rangeBetween(1 - months, 0)
    )
    return summaries.select(
        "stockcode",
        "invoice_month",
        "line_count",
        hll_sketch_estimate("buyers").alias("customers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias(
            f"customers_{months}m"
        ),
    )
