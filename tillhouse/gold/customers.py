"""Customer dimension (SCD Type 1): one row per customer, with no history.

Silver rows from any number of deliveries are applied in a single pass, with the same result as sequential daily loads.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, struct, when

from tillhouse.operators.grouping import max_row_per_key
from tillhouse.operators.history import START_COL, build_versions
from tillhouse.operators.joins import lookup_join

LOCATION_COLUMNS = ("country", "country_code", "region")


def deduplicate_customers(customer_dim: DataFrame) -> DataFrame:
    """Remove duplicates left by earlier loads, keeping the maximum row per customer."""
    return max_row_per_key(customer_dim, ["customerid"])


def get_customer_countries(customer_dim: DataFrame) -> DataFrame:
    """Return the country that `deduplicate_customers` would keep for each customer, reading only two columns."""
    return customer_dim.groupBy("customerid").agg(F.max("country").alias("country"))


def summarize_deliveries(silver: DataFrame) -> DataFrame:
    """Return each customer's `first_delivery` date and `latest` delivery date and location."""
    return silver.groupBy("customerid").agg(
        F.min("delivery_date").alias("first_delivery"),
        F.max(struct("delivery_date", *LOCATION_COLUMNS)).alias("latest"),
    )


def combine_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `summarize_deliveries` results into one summary row per customer."""
    grouped = left.unionByName(right).groupBy("customerid")
    return grouped.agg(
        F.min("first_delivery").alias("first_delivery"), F.max("latest").alias("latest")
    )


def upsert_from_summary(customer_dim: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert each incoming customer's latest location and delivery date, preserving existing insert dates."""
    return (
        deduplicate_customers(customer_dim)
        .join(summary, "customerid", "full")
        .select(
            "customerid",
            *[
                coalesce(f"latest.{column}", column).alias(column)
                for column in LOCATION_COLUMNS
            ],
            coalesce("record_insert_date", "first_delivery").alias(
                "record_insert_date"
            ),
            coalesce("latest.delivery_date", "record_update_date").alias(
                "record_update_date"
            ),
        )
    )


def upsert_customers(customer_dim: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert customers, setting the update date to the latest delivery date even if no attributes changed."""
    return upsert_from_summary(customer_dim, summarize_deliveries(silver))


def upsert_changed_customers(customer_dim: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert only new or changed customers, so the update date reflects the latest attribute change."""
    location = struct(*LOCATION_COLUMNS)
    existing = deduplicate_customers(customer_dim).select(
        "customerid", location.alias("stored")
    )
    prev_location = coalesce(
        lag(location).over(Window.partitionBy("customerid").orderBy("delivery_date")),
        "stored",
    )
    joined = silver.join(existing, "customerid", "left").withColumn(
        "moved", ~location.eqNullSafe(prev_location)
    )
    return upsert_customers(customer_dim, joined.filter("moved"))


def compute_change_set(customer_dim: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the change type an upsert would apply to each incoming customer, with the new and old country."""
    change_type = (
        when(isnull("country"), "new")
        .when(col("latest.country") != col("country"), "moved")
        .when(
            struct("latest.country_code", "latest.region")
            != struct("country_code", "region"),
            "recoded",
        )
        .otherwise("unchanged")
    )
    joined = summarize_deliveries(silver).join(
        deduplicate_customers(customer_dim), "customerid", "left"
    )
    return joined.select(
        "customerid",
        change_type.alias("change"),
        "latest.country",
        col("country").alias("old_country"),
    )


def refresh_locations(
    customer_dim: DataFrame, countries: DataFrame, run_date: date
) -> DataFrame:
    """Refresh country codes and regions from the country reference, recording each row's outcome in `status`."""
    country_lookup = countries.select(
        "country", struct("country_code", "region").alias("listed")
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(col("listed") == struct("country_code", "region"), "unchanged")
        .otherwise("refreshed")
    )
    joined = lookup_join(
        deduplicate_customers(customer_dim), country_lookup, "country", "left"
    ).withColumn("status", status)
    update_date = when(col("status") == "refreshed", lit(run_date)).otherwise(
        col("record_update_date")
    )
    return joined.withColumns(
        {
            "country_code": coalesce("listed.country_code", "country_code"),
            "region": coalesce("listed.region", "region"),
            "record_update_date": update_date,
        }
    ).drop("listed")


def build_country_history(silver: DataFrame) -> DataFrame:
    """Build validity periods for each customer's country, which the Type 1 dimension does not retain."""
    return build_versions(
        silver.select(
            "customerid", *LOCATION_COLUMNS, col("delivery_date").alias(START_COL)
        ),
        "customerid",
    )
