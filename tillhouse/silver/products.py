"""Cleanse product deliveries in a single pass, treating each `delivery_date` independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, when

from tillhouse.functions.products import (
    DOCUMENTED_CODE_PATTERN,
    clean_description,
    is_catalogue_text,
    is_goods_code,
)
from tillhouse.functions.text import parse_price
from tillhouse.operators.grouping import (
    deduplicate_with_counts,
    max_row_per_key,
    min_row_per_key,
)
from tillhouse.operators.joins import lookup_join


def is_merchandise() -> Column:
    """Return a predicate that matches product rows, excluding service charges and staff notes."""
    return is_goods_code("stockcode") & is_catalogue_text("description")


def get_distinct_descriptions(delivered: DataFrame) -> DataFrame:
    """Return the distinct pairs of stock code and cleaned description across all deliveries, regardless of price."""
    merchandise = delivered.filter(is_merchandise())
    return merchandise.select(
        "stockcode", clean_description("description").alias("description")
    ).distinct()


def clean_candidate_rows(delivered: DataFrame) -> DataFrame:
    """Select and clean the rows that are eligible for silver. Unparseable prices become null."""
    return delivered.filter(is_merchandise() & isnotnull("unitprice")).select(
        "delivery_date",
        "stockcode",
        clean_description("description").alias("description"),
        parse_price("unitprice").alias("unitprice"),
    )


def deduplicate_by_description(products: DataFrame) -> DataFrame:
    """Keep one row per delivery and description: the highest stock code, at its lowest non-null price."""
    return max_row_per_key(
        products, ["delivery_date", "description"], "stockcode", -col("unitprice")
    )


def deduplicate_by_code(products: DataFrame) -> DataFrame:
    """Deduplicate by description, then keep the description that sorts first for each delivery and stock code."""
    return min_row_per_key(
        deduplicate_by_description(products),
        ["delivery_date", "stockcode"],
        "description",
    )


def cleanse_products(delivered: DataFrame) -> DataFrame:
    """Return one row per delivery and code. Prices are checked last, so a bad price on that row drops the code."""
    return deduplicate_by_code(clean_candidate_rows(delivered)).filter(
        col("unitprice") > 0
    )


def cleanse_products_strictly(delivered: DataFrame) -> DataFrame:
    """Like `cleanse_products`, but require the documented code format and a valid price before deduplicating."""
    is_valid = col("stockcode").rlike(DOCUMENTED_CODE_PATTERN) & (col("unitprice") > 0)
    return deduplicate_by_code(clean_candidate_rows(delivered).filter(is_valid))


def get_rejected_products(delivered: DataFrame) -> DataFrame:
    """Return the distinct raw rows that `cleanse_products` drops, each with the first rule it fails."""
    candidates = clean_candidate_rows(delivered)
    description_codes = deduplicate_by_description(candidates).select(
        "delivery_date", "description", "stockcode"
    )
    deduplicated = deduplicate_by_code(candidates).toDF(
        "delivery_date", "stockcode", "kept_text", "kept_price"
    )
    distinct_rows = deduplicate_with_counts(delivered).withColumns(
        {"text": clean_description("description"), "price": parse_price("unitprice")}
    )
    with_owner = lookup_join(
        distinct_rows,
        description_codes.toDF("delivery_date", "text", "owner"),
        ["delivery_date", "text"],
        "left",
    )
    joined = lookup_join(
        with_owner, deduplicated, ["delivery_date", "stockcode"], "left"
    )
    reason = (
        when(~is_goods_code("stockcode"), "bad_code")
        .when(isnull("unitprice"), "missing_price")
        .when(~is_catalogue_text("description"), "bad_description")
        .when(col("stockcode") != col("owner"), "description_taken")
        .when(
            ~(equal_null("text", "kept_text") & equal_null("price", "kept_price")),
            "code_repeated",
        )
        .when(isnull("price") | (col("price") <= 0), "bad_price")
    )
    output_cols = ["delivery_date", "stockcode", "description", "unitprice"]
    return joined.select(*output_cols, reason.alias("reason"), "copies").filter(
        isnotnull("reason")
    )
