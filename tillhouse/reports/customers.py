"""Customer reports: counts by country, RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tillhouse.functions.dates import calendar_months_between
from tillhouse.gold.customers import get_customer_countries
from tillhouse.operators.ranking import filter_top_ranks, with_rank_counts
from tillhouse.reports.sales import join_current_prices, filter_dated_lines
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def customers_per_country(customer_dim: DataFrame) -> DataFrame:
    return (
        get_customer_countries(customer_dim)
        .groupBy("country")
        .agg(count("*").alias("count_of_customers"))
    )


def top_countries(customer_dim: DataFrame, ranks: int = 10) -> DataFrame:
    """Return the top countries by customer count. Tied countries share a rank and are all included."""
    ranked = filter_top_ranks(
        customers_per_country(customer_dim), "count_of_customers", ranks
    )
    return ranked.orderBy("rank", "country").drop("rank")


def compute_rfm_measures(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Compute each buyer's days since last purchase, invoice count and exact revenue at current prices."""
    invoices = (
        join_current_prices(filter_dated_lines(order_fact), product_dim)
        .groupBy("customerid", "invoiceno")
        .agg(F.max("invoice_day").alias("invoice_day"), F.sum("value").alias("value"))
    )
    buyers = materialize(
        invoices.groupBy("customerid").agg(
            F.max("invoice_day").alias("last_purchase"),
            count("invoiceno").alias("invoices"),
            F.sum("value").alias("revenue"),
        )
    )
    recency = datediff(buyers.select(F.max("last_purchase")).scalar(), "last_purchase")
    return buyers.select(
        "customerid", recency.alias("recency_days"), "invoices", "revenue"
    )


def compute_rfm_scores(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM measure, based on the share of buyers with a strictly worse value."""

    def score(worse_count: Column) -> Column:
        return (
            call_function("div", worse_count * SCORE_LEVELS, col("population")) + 1
        ).cast("int")

    ranked = with_rank_counts(
        compute_rfm_measures(order_fact, product_dim),
        "recency_days",
        "invoices",
        "revenue",
    )
    less_recent_count = (
        col("population") - col("recency_days_below") - col("recency_days_equal")
    )
    return ranked.select(
        "customerid",
        "recency_days",
        "invoices",
        col("revenue").cast("double"),
        score(less_recent_count).alias("r_score"),
        score(col("invoices_below")).alias("f_score"),
        score(col("revenue_below")).alias("m_score"),
    )


def compute_cohort_retention(order_fact: DataFrame) -> DataFrame:
    """Compute the share of each monthly first-purchase cohort that buys in its first month and each later month."""
    buyers = (
        filter_dated_lines(order_fact)
        .groupBy("customerid")
        .agg(collect_set("invoice_month").alias("months"))
    )
    buyer_months = buyers.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    active_counts = buyer_months.groupBy("cohort_month", "month").count()
    age_entry = struct(calendar_months_between("month", "cohort_month"), "count")
    cohorts = active_counts.groupBy("cohort_month").agg(
        map_from_entries(collect_list(age_entry)).alias("active")
    )
    last_month = order_fact.select(F.max("invoicedate")).scalar()
    cohort_ages = cohorts.withColumn(
        "ages", sequence(lit(0), calendar_months_between(last_month, "cohort_month"))
    )
    cohort_counts = cohort_ages.select(
        "cohort_month", "active", explode("ages").alias("months_since")
    ).select(
        "cohort_month",
        "months_since",
        try_element_at("active", lit(0)).alias("cohort_size"),
        coalesce(try_element_at("active", "months_since"), lit(0)).alias(
            "active_customers"
        ),
    )
    return cohort_counts.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )
