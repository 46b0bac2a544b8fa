"""Monitoring and data profiling for the raw feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_date,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.dates import at_hour, hour_start
from tillhouse.functions.text import parse_timestamp
from tillhouse.schemas import ORDER_FEED, Feed

ALLOWED_DELAY = "interval 2 hours"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

BUCKETS_PER_HEAVY_KEY = 50


def monitor_deliveries(order_feed: DataFrame) -> DataFrame:
    """Count total, re-sent, undated, late and future-dated rows for every hour from the first delivery to the last."""
    hour = col("delivery_hour")
    event_time = col("time")
    orders = order_feed.withColumns(
        {
            "delivery_hour": hour_start("delivered_at"),
            "time": parse_timestamp("invoicedate"),
        }
    )
    hourly = orders.groupBy(hour).agg(
        count("*").alias("row_count"),
        count_if(isnull(event_time)).alias("unreadable_times"),
        count_if(event_time < hour - expr(ALLOWED_DELAY)).alias("late_rows"),
        count_if(event_time > hour).alias("future_rows"),
    )
    counts = hourly.join(_count_first_deliveries(orders), "delivery_hour", "left")
    resent_rows = (col("row_count") - col("first_sent")).alias("resent_rows")
    all_hours = (
        _build_hour_spine(order_feed).join(counts, "delivery_hour", "left").fillna(0)
    )
    return all_hours.select(
        hour, "row_count", resent_rows, "unreadable_times", "late_rows", "future_rows"
    )


def _count_first_deliveries(orders: DataFrame) -> DataFrame:
    """Count the rows per hour not seen in any earlier hour. Each order line is shuffled as a single string key."""
    line_key = concat_ws(
        ",",
        *[concat_ws(":", octet_length(field), field) for field in ORDER_FEED.fields]
    )
    return (
        orders.groupBy(line_key.alias("line"), "delivery_hour")
        .count()
        .groupBy("line")
        .agg(
            F.min("delivery_hour").alias("first_hour"),
            min_by("count", "delivery_hour").alias("copies"),
        )
        .groupBy(col("first_hour").alias("delivery_hour"))
        .agg(F.sum("copies").alias("first_sent"))
    )


def _build_hour_spine(order_feed: DataFrame) -> DataFrame:
    bounds = order_feed.agg(
        hour_start(F.min("delivered_at")).alias("first"),
        F.max("delivered_at").alias("last"),
    )
    return (
        bounds.withColumn("day", explode(sequence(to_date("first"), to_date("last"))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("delivery_hour", at_hour("day", "hour"))
        .filter(col("delivery_hour").between(col("first"), col("last")))
        .select("delivery_hour")
    )


def profile(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute the row count, blank count, maximum length and approximate distinct count per delivery day and field."""

    def build_field_stats(field: str) -> Column:
        value = when(trim(field) != "", col(field))
        return struct(
            lit(field).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("blank_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS)).alias(
                "distinct_values"
            ),
        )

    by_day = df.groupBy(to_date(feed.stamp).alias("delivery_day"))
    return by_day.agg(
        array(*map(build_field_stats, feed.fields)).alias("fields")
    ).select("delivery_day", inline("fields"))


def find_heavy_hitters(
    df: DataFrame, columns: list[str], one_in_n: int = 200
) -> DataFrame:
    """Return the values in `columns` that occur in at least 1/`one_in_n` of all rows.

    The first pass counts rows per hash bucket, so its memory use is independent of cardinality. A heavy hitter always
    falls in a bucket that meets the threshold, so the second pass computes exact counts only for values in those buckets.
    """
    values = df.unpivot([], columns, "column_name", "value").filter(isnotnull("value"))
    bucketed = values.withColumn(
        "bucket", pmod(xxhash64("value"), lit(BUCKETS_PER_HEAVY_KEY * one_in_n))
    )
    total_rows = lit(df.count()).cast("bigint")

    def find_frequent(candidates: DataFrame, key: str) -> DataFrame:
        counts = candidates.groupBy("column_name", key).agg(
            count("*").alias("estimated_rows")
        )
        return counts.filter(col("estimated_rows") * one_in_n >= total_rows)

    # Safe to broadcast: at most `one_in_n` buckets per column can meet the threshold.
    candidates = bucketed.join(
        broadcast(find_frequent(bucketed, "bucket")),
        ["column_name", "bucket"],
        "left_semi",
    )
    return find_frequent(candidates, "value").withColumn("total_rows", total_rows)
