"""Validate order lines against the gold dimensions.

A line is a distinct combination of the feed's five text fields, regardless of how often it was delivered. The load
joins rows to the unknown customer ids and stock codes instead of the full dimensions. While the unknown keys are small
enough to broadcast, rows are shuffled only for deduplication and aggregation. Otherwise they are shuffled for the two
joins, the second of which co-locates all rows of a silver order. Either plan needs two shuffles. Only rows whose code
may be unknown are partitioned by code. The rest are partitioned by invoice, which compresses much better.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    to_date,
    when,
)

from tillhouse.functions.text import parse_quantity, parse_timestamp
from tillhouse.operators.grouping import deduplicate_with_counts
from tillhouse.operators.history import is_open
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import flag_candidates, build_bloom_filter
from tillhouse.schemas import ORDER_FEED
from tillhouse.sources.scratch import materialize

SILVER_KEY = ("invoiceno", "stockcode", "invoicedate", "customerid")
# Salt each code across this many buckets, so that a hot key does not trigger a skew split and an extra shuffle.
CODE_SALT_BUCKETS = 8
# Rows that cannot match an unknown code are spread across many more buckets.
INVOICE_BUCKETS = 1 << 15
SALTED_JOIN_KEY = ("doubtful_code", "share")


def deduplicate_lines(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate order lines, adding `copies`, `first_delivered_at` and the parsed fields."""
    lines = raw_orders.groupBy(*ORDER_FEED.fields).agg(
        count("*").alias("copies"), F.min("delivered_at").alias("first_delivered_at")
    )
    return with_parsed_fields(lines)


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add `units` and `invoice_ts`, each null if its source field cannot be parsed."""
    return lines.withColumns(
        {
            "units": parse_quantity("quantity"),
            "invoice_ts": parse_timestamp("invoicedate"),
        }
    )


def is_sale() -> Column:
    """Return a predicate that is true for sales, false for returns and null for unparseable quantities."""
    return col("units") > 0


def get_known_customers(customer_dim: DataFrame) -> DataFrame:
    return customer_dim.select("customerid").distinct()


def get_current_codes(product_dim: DataFrame) -> DataFrame:
    """Return the distinct stock codes that have an open version."""
    return product_dim.filter(is_open()).select("stockcode").distinct()


def filter_accepted_lines(
    lines: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Keep only sales of a current product to a known customer."""
    customer_sales = lookup_join(
        lines.filter(is_sale()),
        get_known_customers(customer_dim),
        "customerid",
        "left_semi",
    )
    return lookup_join(
        customer_sales, get_current_codes(product_dim), "stockcode", "left_semi"
    )


def find_unknown_keys(
    raw_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Return a (`field`, `value`) row for each unknown customerid and each non-current stockcode in the orders.

    Once the result is materialized, Spark knows its size and broadcasts it if it is small enough.
    """

    def unpivot_keys(df: DataFrame, *fields: str) -> DataFrame:
        return df.unpivot([], list(fields), "field", "value")

    known_keys = unpivot_keys(customer_dim, "customerid").union(
        unpivot_keys(product_dim.filter(is_open()), "stockcode")
    )
    order_keys = unpivot_keys(raw_orders, "customerid", "stockcode").dropna().distinct()
    return order_keys.join(known_keys.distinct(), ["field", "value"], "left_anti")


def with_rejection_reason(
    lines: DataFrame, unknown_keys: DataFrame, by_share: bool = False
) -> DataFrame:
    """Add a rejection `reason` to each line, using the output of `find_unknown_keys`. It is null for accepted lines.

    With `by_share`, codes are joined on `SALTED_JOIN_KEY`: the stock code (null if it is definitely known) and a
    salt, which is below `CODE_SALT_BUCKETS` whenever the code is set.
    """
    customers, codes = [
        unknown_keys.filter(col("field") == field).toDF(f"unknown_{field}", field)
        for field in ("customerid", "stockcode")
    ]
    if by_share:
        codes = codes.withColumn("share", explode(lit(list(range(CODE_SALT_BUCKETS)))))
        codes = codes.withColumnRenamed("stockcode", "doubtful_code")
    joined = lookup_join(
        lookup_join(lines, customers, "customerid", "left"),
        codes,
        codes.columns[1:],
        "left",
    )
    reason = (
        when(isnull("units"), "unreadable_quantity")
        .when(col("units") <= 0, "non_positive_quantity")
        .when(isnull("customerid"), "missing_customer")
        .when(isnotnull("unknown_customerid"), "unknown_customer")
        .when(isnull("stockcode") | isnotnull("unknown_stockcode"), "unknown_product")
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that have a rejection `reason`, with their raw field values."""
    return validated_lines.filter(isnotnull("reason")).select(
        *ORDER_FEED.fields, "reason", "copies", "first_delivered_at"
    )


def aggregate_lines(accepted_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum quantities into one silver order per `SILVER_KEY`. Any `extra_keys` must be functionally dependent on it."""
    return (
        accepted_lines.groupBy(*SILVER_KEY, *extra_keys)
        .agg(F.sum("units").alias("quantity"))
        .select(*ORDER_FEED.fields)
    )


def cleanse_orders(
    raw_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Validate and deduplicate raw orders, then aggregate the accepted lines into silver orders."""
    unknown_keys = materialize(find_unknown_keys(raw_orders, customer_dim, product_dim))
    return aggregate_lines(
        _validate_sales(raw_orders, unknown_keys).filter(isnull("reason")),
        *SALTED_JOIN_KEY,
    )


def validate_and_aggregate(raw_orders: DataFrame, unknown_keys: DataFrame) -> DataFrame:
    """Return silver orders plus summary rows per salted key and rejection `reason`, all with `lines` and `copies`."""
    order_key_cols = [
        when(isnull("reason"), col(field)).alias(field) for field in SILVER_KEY
    ]
    grouped = _validate_sales(raw_orders, unknown_keys).groupBy(
        "reason", *SALTED_JOIN_KEY, *order_key_cols
    )
    totals = grouped.agg(
        F.sum("units").alias("quantity"),
        count("*").alias("lines"),
        F.sum("copies").alias("copies"),
    )
    return totals.drop(*SALTED_JOIN_KEY)


def _validate_sales(raw_orders: DataFrame, unknown_keys: DataFrame) -> DataFrame:
    """Validate and deduplicate sales with a customer id. Other rows are nulled out and only counted in `copies`."""
    is_valid = is_sale() & isnotnull("customerid")
    masked_cols = [
        when(is_valid, col(column)).alias(column)
        for column in (*ORDER_FEED.fields, "units")
    ]
    invoice_hash = F.hash("invoiceno", "invoicedate", "customerid").alias("invoice")
    masked = raw_orders.withColumn("units", parse_quantity("quantity")).select(
        *masked_cols, invoice_hash
    )
    may_be_unknown = col("may_be_unknown") & isnotnull("stockcode")
    salted = flag_candidates(
        masked,
        "stockcode",
        _build_unknown_key_filter(unknown_keys, "stockcode"),
        "may_be_unknown",
    ).select(
        *ORDER_FEED.fields,
        "units",
        when(may_be_unknown, col("stockcode")).alias("doubtful_code"),
        pmod(
            "invoice",
            when(may_be_unknown, CODE_SALT_BUCKETS).otherwise(INVOICE_BUCKETS),
        ).alias("share"),
    )
    return deduplicate_with_counts(
        with_rejection_reason(salted, unknown_keys, by_share=True)
    )


def _build_unknown_key_filter(unknown_keys: DataFrame, field: str) -> DataFrame:
    return materialize(
        build_bloom_filter(unknown_keys.filter(col("field") == field), "value")
    )


def stage_count_aggs() -> dict[str, Column]:
    """Return aggregates over `validate_and_aggregate` output that count the rows left after each validation stage."""
    is_accepted = isnull("reason")
    has_customer = is_accepted | (col("reason") == "unknown_product")
    is_valid = has_customer | (col("reason") == "unknown_customer")
    stage_counts = {
        "input": col("copies"),
        "valid": when(is_valid, col("copies")),
        "distinct": when(is_valid, col("lines")),
        "known_customer": when(has_customer, col("lines")),
        "current_product": when(is_accepted, col("lines")),
        "aggregated": when(is_accepted, 1),
    }
    return {
        stage: coalesce(F.sum(row_count), lit(0))
        for stage, row_count in stage_counts.items()
    }


def order_total_aggs() -> dict[str, Column]:
    """Return aggregates for the `rows` count and total `quantity` of silver orders or fact rows, 0 for empty input."""
    # Sum as a decimal so that an overflow cannot fail the load.
    quantity = F.sum(col("quantity").cast("decimal(28,0)"))
    return {"rows": count("*"), "quantity": coalesce(quantity.cast("double"), lit(0.0))}


def build_quality_funnel(aggregated: DataFrame) -> DataFrame:
    """Return the remaining and removed row counts per validation stage, given `validate_and_aggregate` output."""
    stage_aggs = stage_count_aggs()
    counts = aggregated.agg(array(*stage_aggs.values()).alias("counts"))
    stage_index = col("place")
    return counts.select(
        "counts", posexplode(lit(list(stage_aggs))).alias("place", "stage")
    ).select(
        (stage_index + 1).alias("stage_no"),
        "stage",
        get("counts", stage_index).alias("row_count"),
        coalesce(
            get("counts", stage_index - 1) - get("counts", stage_index), lit(0)
        ).alias("removed"),
    )


def flag_invoice_conflicts(orders: DataFrame) -> DataFrame:
    """Add a `conflicting` flag that is true if the row's invoice number has more than one customer in `orders`."""
    invoice_customers = (
        orders.filter(isnotnull("invoiceno"))
        .select("invoiceno", "customerid")
        .distinct()
    )
    conflicts = (
        invoice_customers.groupBy("invoiceno")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") > 1)
    )
    flagged = lookup_join(orders, materialize(conflicts), "invoiceno", "left")
    return flagged.select(*orders.columns, isnotnull("buyers").alias("conflicting"))


def filter_early_candidates(
    raw_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Prefilter the input of `find_early_lines` to rows whose customer or code may be missing from the dimensions.

    The Bloom filters allow a few false positives. Duplicates are kept or dropped together, and only keys are shuffled.
    """
    unknown_keys = materialize(find_unknown_keys(raw_orders, customer_dim, product_dim))
    flagged = flag_candidates(
        raw_orders,
        "customerid",
        _build_unknown_key_filter(unknown_keys, "customerid"),
        "may_lack_customer",
    )
    flagged = flag_candidates(
        flagged,
        "stockcode",
        _build_unknown_key_filter(unknown_keys, "stockcode"),
        "may_lack_product",
    )
    return flagged.filter(col("may_lack_customer") | col("may_lack_product")).select(
        *raw_orders.columns
    )


def find_early_lines(
    lines: DataFrame,
    customer_dim: DataFrame,
    product_dim: DataFrame,
    silver_customers: DataFrame,
    silver_products: DataFrame,
) -> DataFrame:
    """Return sales that arrived before their customer or product, with the date both became known, if any.

    Keys in the dimensions are treated as always known. Keys in the silver rows are known from their delivery date.
    """
    customers = _first_seen_dates(
        get_known_customers(customer_dim),
        silver_customers,
        "customerid",
        "customer_since",
    )
    codes = _first_seen_dates(
        get_current_codes(product_dim), silver_products, "stockcode", "product_since"
    )
    sales = lines.filter(is_sale()).dropna(subset=["customerid", "stockcode"])
    joined = lookup_join(
        lookup_join(sales, customers, "customerid", "left"), codes, "stockcode", "left"
    )

    arrived_on = to_date("first_delivered_at")
    lacks_customer = isnull("customer_since") | (col("customer_since") > arrived_on)
    lacks_product = isnull("product_since") | (col("product_since") > arrived_on)
    waiting_for = (
        when(~lacks_product, "customer")
        .when(~lacks_customer, "product")
        .otherwise("both")
    )
    both_known = isnotnull("customer_since") & isnotnull("product_since")
    return joined.filter(lacks_customer | lacks_product).select(
        *ORDER_FEED.fields,
        arrived_on.alias("arrived_on"),
        waiting_for.alias("waiting_for"),
        when(both_known, greatest("customer_since", "product_since")).alias(
            "released_on"
        ),
    )


def _first_seen_dates(
    dim_keys: DataFrame, silver_df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    backdated_keys = dim_keys.withColumn("delivery_date", to_date(lit("0001-01-01")))
    key_dates = backdated_keys.unionByName(silver_df.select(key_col, "delivery_date"))
    return key_dates.groupBy(key_col).agg(F.min("delivery_date").alias(output_col))
