"""Live revenue and best-sellers, corrected when late lines arrive.

Results are partitioned by month, and a batch rewrites only the partitions that its lines can affect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    dense_rank,
    desc,
    explode,
    last_day,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import hour_start
from tillhouse.gold.orders import lines_as_fact_rows
from tillhouse.operators.ranking import filter_top_ranks
from tillhouse.reports.sales import join_current_prices, join_customer_country
from tillhouse.session import SHUFFLE_PARTITIONS
from tillhouse.silver.orders import filter_accepted_lines
from tillhouse.sources.published import (
    PublishedTable,
    month_label,
    distinct_months,
    months_spanned,
)
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import each_batch_of_new_lines, is_dated_sale
from tillhouse.streaming.batches import Batch

HOURLY_REVENUE_SCHEMA = "invoice_hour timestamp_ntz, country string, line_count bigint, units bigint, revenue decimal(38,3)"
DAILY_UNITS_SCHEMA = "day date, stockcode string, units bigint"
TRENDING_PRODUCTS_SCHEMA = "window_start date, stockcode string, units bigint, rank int"

DAILY_ROWS_PER_TASK = 250_000
BUCKETS_PER_TASK = 8


def hourly_revenue_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table(
        "hourly_revenue", HOURLY_REVENUE_SCHEMA, month_of="invoice_hour"
    )


def trending_products_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table(
        "trending_products", TRENDING_PRODUCTS_SCHEMA, month_of="window_start"
    )


def track_hourly_revenue(warehouse: Warehouse) -> DataStreamWriter:
    """Maintain line counts, units and revenue at current prices per invoice hour and country."""

    def update_totals(batch: Batch) -> None:
        customer_dim, product_dim = warehouse.dimensions()
        sales = join_customer_country(
            join_current_prices(lines_as_fact_rows(batch.rows), product_dim),
            customer_dim,
        ).select(
            hour_start("invoicedate").alias("invoice_hour"),
            "country",
            lit(1).alias("line_count"),
            col("quantity").alias("units"),
            col("value").alias("revenue"),
        )
        months = distinct_months(batch.rows, "invoice_ts")
        batch.add_to_totals(
            hourly_revenue_table(warehouse), sales, ["invoice_hour", "country"], months
        )

    return each_batch_of_new_lines(
        warehouse, "hourly_revenue", is_dated_sale(), update_totals
    )


def track_trending_products(
    warehouse: Warehouse, days: int = 7, ranks: int = 10
) -> DataStreamWriter:
    """Maintain the best-selling products for every sliding window of `days` days.

    A silver table stores daily unit totals, so these aggregates are exploded into windows instead of the raw lines.
    """
    first_window = date_sub("day", days - 1)

    def update_rankings(batch: Batch) -> None:
        daily_units = warehouse.silver_table(
            "daily_units", DAILY_UNITS_SCHEMA, month_of="day"
        )
        dated_lines = batch.rows.withColumn("day", to_date("invoice_ts"))
        sales = filter_accepted_lines(dated_lines, *warehouse.dimensions()).select(
            "day", "stockcode", "units"
        )
        months = months_spanned(dated_lines, first_window, "day")
        batch.add_to_totals(daily_units, sales, ["day", "stockcode"], months)

        # Every window that starts in those months is re-ranked, and the last ones extend into the next month.
        input_months = months_spanned(
            dated_lines, first_window, date_add(last_day("day"), days - 1)
        )
        with staged(
            warehouse.spark,
            _get_top_products_per_bucket(
                daily_units.read(input_months), first_window, months, ranks
            ),
        ) as candidates:
            ranked = filter_top_ranks(
                candidates, "units", ranks, within=["window_start"]
            )
            batch.rewrite(trending_products_table(warehouse), months, lambda _: ranked)

    return each_batch_of_new_lines(
        warehouse, "trending_products", is_dated_sale(), update_rankings
    )


def _get_top_products_per_bucket(
    daily_units: DataFrame, first_window: Column, months: list[str], ranks: int
) -> DataFrame:
    """Return unit totals for the products in the top `ranks` of each hash bucket, per window starting in `months`.

    Products are bucketed (the `shelf` column) before daily rows are exploded into windows, so the exploded rows are
    never shuffled. Filtering per bucket is safe because a product's global rank is no better than its bucket rank.
    """
    num_partitions = max(
        daily_units.count() // DAILY_ROWS_PER_TASK,
        int(daily_units.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    totals = (
        daily_units.withColumn(
            "shelf", pmod(xxhash64("stockcode"), lit(BUCKETS_PER_TASK * num_partitions))
        )
        .repartition(num_partitions, "shelf")
        .withColumn(
            "window_start", explode(sequence(unix_date(first_window), unix_date("day")))
        )
        .withColumn("window_start", date_from_unix_date("window_start"))
        .groupBy("shelf", "window_start", "stockcode")
        .agg(F.sum("units").alias("units"))
    )
    rank = dense_rank().over(
        Window.partitionBy("window_start", "shelf").orderBy(desc("units"))
    )
    top_products = totals.withColumn("rank", rank).filter(col("rank") <= ranks)
    return top_products.filter(month_label("window_start").isin(months)).select(
        "window_start", "stockcode", "units"
    )
