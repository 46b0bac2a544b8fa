"""The SCD Type 2 product dimension, which keeps every version of a product.

Stored histories may contain duplicates, overlaps or multiple open versions. Every view here selects one row per
stock code, so joining to it never duplicates an order line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_date, when

from tillhouse.operators import history
from tillhouse.operators.grouping import max_row_per_key, min_row_per_key
from tillhouse.operators.history import END_COL, START_COL

KEY = "stockcode"


def current_products(product_dim: DataFrame) -> DataFrame:
    """Return one open version per stock code, breaking ties by lowest price, then smallest description."""
    open_df = product_dim.filter(history.is_open()).select(
        KEY, "description", "unitprice"
    )
    return min_row_per_key(open_df, [KEY], "unitprice")


def get_current_prices(product_dim: DataFrame) -> DataFrame:
    """Return the same price per stock code as `current_products`, without reading descriptions."""
    return (
        product_dim.filter(history.is_open())
        .groupBy(KEY)
        .agg(F.min("unitprice").alias("current_price"))
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return one version per stock code, chosen by latest start, then lowest price, then smallest description."""
    return min_row_per_key(versions_df, [KEY], -unix_date(START_COL), "unitprice")


def get_catalog_as_of(product_dim: DataFrame, day: date) -> DataFrame:
    """Return the version of each stock code effective on `day`, along with its current price."""
    effective_df = product_dim.filter(history.is_effective_on(lit(day))).select(
        KEY, "description", "unitprice", START_COL
    )
    return get_latest_versions(effective_df).join(
        get_current_prices(product_dim), KEY, "left"
    )


def compute_new_versions(product_dim: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the versions that the silver deliveries add to the dimension."""
    return history.new_versions(
        product_dim, silver_df.withColumnRenamed("delivery_date", START_COL), KEY
    )


def upgrade_legacy_schema(product_dim: DataFrame) -> DataFrame:
    """Deduplicate a legacy history and add null `product_code` and `product_category` columns."""
    null_cols = [
        lit(None).cast("string").alias(name)
        for name in ("product_code", "product_category")
    ]
    return product_dim.select(
        KEY, "description", "unitprice", *null_cols, START_COL, END_COL
    ).distinct()


def change_set(product_dim: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Diff one cleansed delivery against the dimension, returning new and current values and the change type."""
    compare_cols = [KEY, "description", "unitprice"]
    changed_df = delivery_df.join(
        product_dim.filter(history.is_open()).select(*compare_cols).distinct(),
        compare_cols,
        "left_anti",
    )
    current_df = current_products(product_dim).toDF(
        KEY, "old_description", "old_unitprice"
    )
    change_type = (
        when(isnull("old_unitprice"), "new")
        .when(col("description") == col("old_description"), "price")
        .when(col("unitprice") == col("old_unitprice"), "description")
        .otherwise("both")
    )
    return changed_df.join(current_df, KEY, "left").select(
        KEY,
        change_type.alias("change"),
        "description",
        "unitprice",
        "old_description",
        "old_unitprice",
    )


def merge_on_run_dates(
    product_dim: DataFrame, cleansed_df: DataFrame, run_date: Column
) -> DataFrame:
    """Merge deliveries effective on their `run_date`, keeping only the latest per stock code and run date."""
    dated_df = cleansed_df.select(
        KEY, "description", "unitprice", run_date.alias(START_COL), "delivery_date"
    )
    latest_df = max_row_per_key(dated_df, [KEY, START_COL], "delivery_date").drop(
        "delivery_date"
    )
    return history.restate_versions(product_dim, latest_df, KEY)


def repair_history(product_dim: DataFrame) -> DataFrame:
    """Rebuild the history without gaps, overlaps or duplicates. A stock code stays open if it had any open row."""
    attribute_cols = [
        column
        for column in product_dim.columns
        if column not in (KEY, START_COL, END_COL, "unitprice")
    ]
    deduped_df = product_dim.groupBy(KEY, START_COL).agg(
        F.min(struct("unitprice", *attribute_cols)).alias("kept"),
        F.max(END_COL).alias(END_COL),
    )
    states_df = deduped_df.select(
        KEY,
        START_COL,
        "kept.*",
        F.max(END_COL).over(Window.partitionBy(KEY)).alias(END_COL),
    )
    return history.build_versions(states_df, KEY).select(*product_dim.columns)
