"""Revenue reports by country, customer and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
    year,
)

from tillhouse.functions.money import rounded_ratio
from tillhouse.gold.customers import (
    build_country_history,
    get_customer_countries,
    deduplicate_customers,
)
from tillhouse.gold.prices import PriceLookup
from tillhouse.operators.history import END_COL, START_COL, is_open
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.sales import (
    cast_to_double,
    join_current_prices,
    filter_dated_lines,
    join_customer_country,
)
from tillhouse.sources.scratch import materialize


def revenue_by_country(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Compute each country's revenue at current prices and its share of the total, rounding to cents per customer."""
    lines = join_current_prices(order_fact, product_dim)
    customer_totals = lines.groupBy("customerid").agg(
        F.round(F.sum("value"), 2).alias("billed")
    )
    # Materialize, or the subquery for the total would reprice every line once Spark has re-planned a join.
    billed_amounts = materialize(
        customer_totals.join(get_customer_countries(customer_dim), "customerid").select(
            "country", "billed"
        )
    )
    country_totals = billed_amounts.groupBy("country").agg(
        F.sum("billed").alias("revenue_contribution")
    )
    with_total = country_totals.withColumn(
        "total_revenue", country_totals.select(F.sum("revenue_contribution")).scalar()
    )
    percentage = rounded_ratio(
        col("revenue_contribution") * 100, col("total_revenue"), 3
    )
    shares = with_total.withColumn("contribution_percentage", percentage)
    return cast_to_double(shares, *shares.columns[1:]).orderBy(
        desc("contribution_percentage"), "country"
    )


def compute_revenue_by_customer(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Compute each customer's revenue at current prices and dense rank within their country."""
    customer_totals = (
        join_current_prices(order_fact, product_dim)
        .groupBy("customerid")
        .agg(
            count_distinct("invoiceno").alias("invoices"),
            F.sum("quantity").alias("units"),
            F.round(F.sum("value"), 2).alias("revenue"),
        )
    )
    customers = materialize(
        get_customer_countries(customer_dim).join(customer_totals, "customerid")
    )
    # Customers may be skewed toward one country, so rank in buckets instead of one window partition per country.
    distinct_revenues = customers.select("country", "revenue").distinct()
    ranked_revenues = with_running_totals(
        distinct_revenues, [desc("revenue")], ["country"], place=lit(1)
    )
    ranks = ranked_revenues.select(
        "country", "revenue", col("place").cast("int").alias("country_rank")
    )
    return cast_to_double(
        lookup_join(customers, ranks, ["country", "revenue"]), "revenue"
    )


def compute_revenue_rollup(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Roll up buyers, invoices, units and revenue by country, region and grand total, per month and overall."""
    # Grouping sets replicate every input row, so pre-aggregate the lines to invoice level.
    invoices = (
        join_current_prices(filter_dated_lines(order_fact), product_dim)
        .groupBy("customerid", "invoiceno", "invoice_month")
        .agg(F.sum("quantity").alias("quantity"), F.sum("value").alias("value"))
    )
    customer_locations = deduplicate_customers(customer_dim).select(
        "customerid", "region", "country"
    )
    levels = [["region", "country"], ["region"], []]
    grouping_sets = [
        level + period for level in levels for period in (["invoice_month"], [])
    ]
    level_label = when(grouping("region") == 1, "total").when(
        grouping("country") == 1, "region"
    )
    summary = (
        lookup_join(invoices, customer_locations, "customerid")
        .groupingSets(grouping_sets, "region", "country", "invoice_month")
        .agg(
            level_label.otherwise("country").alias("level"),
            count_distinct("customerid").alias("customers"),
            count_distinct("invoiceno").alias("invoices"),
            F.sum("quantity").alias("units"),
            F.sum("value").cast("double").alias("revenue"),
        )
    )
    return summary.select(
        "level", *[column for column in summary.columns if column != "level"]
    )


def compute_daily_revenue_trend(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Compute revenue per country and calendar day, with rolling 7-day, rolling 28-day and year-to-date totals."""
    lines = join_customer_country(
        join_current_prices(filter_dated_lines(order_fact), product_dim), customer_dim
    )
    sales = materialize(
        lines.groupBy("country", "invoice_day").agg(F.sum("value").alias("revenue"))
    )
    calendar = sales.select(
        sequence(F.min("invoice_day"), F.max("invoice_day"))
    ).scalar()
    countries = sales.select("country").distinct().withColumn("calendar", calendar)
    date_spine = countries.select("country", explode("calendar").alias("invoice_day"))
    daily_revenue = date_spine.join(
        sales, ["country", "invoice_day"], "left"
    ).withColumn("revenue", coalesce("revenue", lit(0)))
    country_window = Window.partitionBy("country").orderBy("invoice_day")
    windows = {
        "revenue_7d": country_window.rowsBetween(-6, 0),
        "revenue_28d": country_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("country", year("invoice_day")).orderBy(
            "invoice_day"
        ),
    }
    trend = daily_revenue.withColumns(
        {name: F.sum("revenue").over(window) for name, window in windows.items()}
    )
    return cast_to_double(trend, "revenue", *windows)


def price_lines_as_of(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add the product version in effect on each line's invoice date and the revenue at that price, or nulls if none."""
    priced_lines = PriceLookup(product_dim).priced_on(
        order_fact, to_date("invoicedate"), "left"
    )
    return priced_lines.withColumn(
        "revenue", (col("quantity") * col("unitprice")).cast("double")
    )


def compute_revenue_restatement(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Compare revenue at invoice-date prices with revenue at current prices, per month and country."""
    lines = join_current_prices(filter_dated_lines(order_fact), product_dim)
    priced_lines = PriceLookup(product_dim).priced_on(lines, col("invoice_day"))
    totals = (
        join_customer_country(priced_lines, customer_dim)
        .groupBy("invoice_month", "country")
        .agg(
            count("*").alias("line_count"),
            F.sum(col("quantity") * col("unitprice")).alias("revenue_at_sale"),
            F.sum("value").alias("revenue_at_current"),
        )
        .withColumn("difference", col("revenue_at_current") - col("revenue_at_sale"))
    )
    return cast_to_double(totals, "revenue_at_sale", "revenue_at_current", "difference")


def compute_revenue_by_country_at_sale(
    new_orders: DataFrame,
    silver_customers: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
) -> DataFrame:
    """Aggregate `new_orders` revenue by the customer's country as of the invoice date and by their current country.

    Includes only customers in the dimension and current products. The country in `customer_dim` applies until a silver
    delivery overrides it.
    """
    lines = join_current_prices(filter_dated_lines(new_orders), product_dim)
    daily_revenue = join_customer_country(
        lines.groupBy("customerid", "invoice_day").agg(F.sum("value").alias("value")),
        customer_dim,
    )
    country_history = materialize(build_country_history(silver_customers))
    country_versions = country_history.select(
        "customerid", col("country").alias("then"), START_COL, END_COL
    )
    current_countries = country_history.filter(is_open()).select(
        "customerid", col("country").alias("now")
    )
    invoice_day = col("invoice_day")
    is_effective = (col(START_COL) <= invoice_day) & (
        is_open() | (invoice_day < col(END_COL))
    )
    joined = lookup_join(
        lookup_join(
            daily_revenue, country_versions, "customerid", "left", where=is_effective
        ),
        current_countries,
        "customerid",
        "left",
    )

    country_by_metric = {
        "revenue_at_sale": coalesce("then", "country"),
        "revenue_latest": coalesce("now", "country"),
    }
    unpivoted = joined.withColumns(country_by_metric).unpivot(
        "value", list(country_by_metric), "role", "country"
    )
    aggs = [
        F.sum(when(col("role") == metric, col("value")).otherwise(0)).alias(metric)
        for metric in country_by_metric
    ]
    return cast_to_double(unpivoted.groupBy("country").agg(*aggs), *country_by_metric)


def compute_invoice_value_quantiles(
    order_fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per country, with a rank error of at most 0.05%."""
    lines = join_current_prices(order_fact.filter(isnotnull("invoiceno")), product_dim)
    invoices = lines.groupBy("invoiceno", "customerid").agg(
        F.sum("value").cast("double").alias("value")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("value", list(probabilities.values()), accuracy=2000)
    return (
        join_customer_country(invoices, customer_dim)
        .groupBy("country")
        .agg(
            count("*").alias("invoices"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)]
        )
    )
