"""Cleanse customer deliveries in a single pass, treating each `delivery_date` independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, trim, when

from tillhouse.functions.text import empty_as_null
from tillhouse.operators.grouping import deduplicate_with_counts
from tillhouse.operators.joins import lookup_join

# Maps source country names to their canonical names in the reference table.
COUNTRY_ALIASES = {"EIRE": "Ireland", "USA": "United States", "RSA": "South Africa"}


def resolve_country_alias(country: Column) -> Column:
    alias_exprs = [
        when(country == alias, name) for alias, name in COUNTRY_ALIASES.items()
    ]
    return coalesce(*alias_exprs, country)


def filter_complete_rows(raw_customers: DataFrame) -> DataFrame:
    """Trim `customerid` and `country`, and keep rows where both are non-empty."""
    trimmed = raw_customers.withColumns(
        {"customerid": trim("customerid"), "country": trim("country")}
    )
    return trimmed.filter((col("customerid") != "") & (col("country") != ""))


def deduplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Deduplicate by delivery date and customer ID, keeping the maximum `country` value before alias resolution."""
    return (
        filter_complete_rows(raw_customers)
        .groupBy("delivery_date", "customerid")
        .agg(F.max("country").alias("country"))
    )


def cleanse_customers(
    raw_customers: DataFrame, countries: DataFrame, id_pattern: str | None = None
) -> DataFrame:
    """Deduplicate by delivery date and customer ID, add country code and region, and drop unknown countries.

    If `id_pattern` is given, IDs must fully match it. Otherwise any ID is valid.
    """
    customers = deduplicate_customers(raw_customers).withColumn(
        "country", resolve_country_alias(col("country"))
    )
    if id_pattern:
        customers = customers.filter(col("customerid").rlike(rf"^(?:{id_pattern})\z"))
    return lookup_join(customers, countries, "country")


def get_rejected_customers(raw_customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct raw rows that `cleanse_customers` drops, with the first validation rule each one fails."""
    customer_id = empty_as_null(trim("customerid"))
    country = empty_as_null(trim("country"))
    distinct_rows = deduplicate_with_counts(raw_customers).withColumns(
        {"id": customer_id, "name": resolve_country_alias(country)}
    )
    retained_rows = deduplicate_customers(raw_customers).toDF(
        "delivery_date", "id", "winner"
    )
    country_lookup = countries.select(col("country").alias("name"), "country_code")
    joined = lookup_join(
        lookup_join(distinct_rows, retained_rows, ["delivery_date", "id"], "left"),
        country_lookup,
        "name",
        "left",
    )
    reason = (
        when(isnull("id"), "missing_id")
        .when(isnull("name"), "missing_country")
        .when(country < col("winner"), "outranked")
        .when(isnull("country_code"), "unknown_country")
    )
    with_reason = joined.select(
        "delivery_date", "customerid", "country", reason.alias("reason"), "copies"
    )
    return with_reason.filter(isnotnull("reason"))
