"""Find country names missing from the reference table, which cause customers to be excluded from silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    length,
    levenshtein,
    lower,
    sequence,
)

from tillhouse.operators.grouping import min_row_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.silver.customers import filter_complete_rows, resolve_country_alias


def find_unmatched_countries(
    customer_feed: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched country name with its row count, customer count and closest reference name."""
    normalized = filter_complete_rows(customer_feed).withColumn(
        "country", resolve_country_alias(col("country"))
    )
    unmatched = (
        lookup_join(normalized, countries.select("country"), "country", "left_anti")
        .groupBy("country")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customerid").alias("customers"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    return _with_closest_match(unmatched, countries, max_edits)


def _with_closest_match(
    unmatched: DataFrame, countries: DataFrame, max_edits: int
) -> DataFrame:
    """Add the closest reference name and its case-insensitive Levenshtein `distance`.

    Length is the blocking key, since names can only match if their lengths differ by at most `max_edits`.
    """
    input_name = lower("country")
    ref_name = lower("suggestion")
    candidate_lengths = sequence(
        length(ref_name) - max_edits, length(ref_name) + max_edits
    )
    lookup = countries.select(col("country").alias("suggestion")).withColumn(
        "length", explode(candidate_lengths)
    )
    distance = levenshtein(input_name, ref_name)
    with_length = unmatched.withColumn("length", length(input_name))
    candidates = lookup_join(
        with_length, lookup, "length", "left", where=distance <= max_edits
    )
    scored = candidates.select(
        *unmatched.columns, "suggestion", distance.alias("distance")
    )
    return min_row_per_key(scored, ["country"], "distance", "suggestion")
