"""End-to-end warehouse runs on an extract, with control totals for reconciliation."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillhouse.bronze.jobs import deliver_lines
from tillhouse.bronze.landing import parse_date_from_file_name
from tillhouse.gold.products import current_products
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.nightly import LOAD_JOBS, run_jobs
from tillhouse.reports.jobs import write_revenue_by_country
from tillhouse.schemas import CUSTOMER_FEED, FEEDS, ORDER_FEED, PRODUCT_FEED
from tillhouse.sources.extract import GOLD_TABLES, open_extract
from tillhouse.sources.receipts import BatchStateStore
from tillhouse.sources.warehouse import Warehouse


class SimulatedPublishFailure(Exception):
    """Raised by the recovery drill after a table is written but before it is published."""


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all loads and reports, and return the row count and a control total for each job's output.

    Returns one row per job. The control total is the distinct country count for customers, the sum of prices for
    products, the sum of quantities for orders, and the sum of the main metric for reports. The order loads collect
    their totals during the write to avoid rereading the two large outputs.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=FEEDS, gold=GOLD_TABLES)
    results = run_jobs(warehouse)
    outputs = {
        "customer_silver_load": (
            warehouse.read_silver(CUSTOMER_FEED),
            count_distinct("country"),
        ),
        "customer_gold_load": (
            warehouse.customer_dim().read(),
            count_distinct("country"),
        ),
        "product_silver_load": (
            warehouse.read_silver(PRODUCT_FEED),
            F.sum("unitprice"),
        ),
        "product_gold_load": (warehouse.product_dim().read(), F.sum("unitprice")),
        "top_countries": (results["top_countries"], F.sum("count_of_customers")),
        "revenue_by_country": (
            results["revenue_by_country"],
            _decimal_sum("revenue_contribution"),
        ),
        "price_band_sales": (
            results["price_band_sales"],
            F.sum("sales_by_product_group"),
        ),
        "price_change_rank": (results["price_change_rank"], _decimal_sum("drop_diff")),
    }
    batch_state = BatchStateStore(warehouse, ORDER_FEED).latest
    order_metrics = {
        "order_silver_load": batch_state.silver_totals,
        "order_gold_load": batch_state.gold_totals,
    }
    return _control_totals("job", outputs).unionByName(
        _metrics_to_control_totals(spark, order_metrics)
    )


def warehouse_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load from the feeds alone and return the revenue by country report.

    No silver or gold tables exist beforehand, so orders are validated against the dimensions loaded in the same
    run.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=FEEDS)
    run_jobs(warehouse, LOAD_JOBS)
    return write_revenue_by_country(warehouse)


def landed_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files of all three feeds through silver into gold, regardless of column order.

    A file's delivery date comes from its subfolder name. Malformed lines and files without a date or a feed are
    quarantined. Returns the full updated fact table joined to each customer's country and each product's current row.
    """
    extract = open_extract(spark, folder)
    warehouse = extract.warehouse(gold=GOLD_TABLES)
    deliver_lines(warehouse, extract.landing_lines, parse_date_from_file_name())
    run_jobs(warehouse, LOAD_JOBS)
    customer_dim, product_dim = warehouse.dimensions()
    orders = lookup_join(
        warehouse.order_fact().read(),
        customer_dim.select("customerid", "country"),
        "customerid",
        "left",
    )
    return lookup_join(orders, current_products(product_dim), "stockcode", "left")


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run a recovery drill: fail the loads before the product dimension is published, resume them, then rerun them.

    Returns the control totals of the gold tables as visible to readers after each of the three attempts.
    """
    warehouse = open_extract(spark, folder).warehouse(feeds=FEEDS, gold=GOLD_TABLES)
    attempt_totals = []
    for attempt, audit in enumerate([_fail_on_product_dim, None, None], start=1):
        with suppress(SimulatedPublishFailure):
            run_jobs(replace(warehouse, audit=audit), LOAD_JOBS)
        attempt_totals.append(
            _gold_control_totals(warehouse).select(lit(attempt).alias("attempt"), "*")
        )
    return reduce(DataFrame.unionByName, attempt_totals)


def _fail_on_product_dim(table_name: str, _rows: DataFrame) -> None:
    if table_name == "product_dim":
        raise SimulatedPublishFailure("stopped by the recovery drill")


def _gold_control_totals(warehouse: Warehouse) -> DataFrame:
    tables = {
        "customer_dim": (warehouse.customer_dim().read(), count_distinct("country")),
        "product_dim": (warehouse.product_dim().read(), F.sum("unitprice")),
        "order_fact": (warehouse.order_fact().read(), F.sum("quantity")),
    }
    return _control_totals("table_name", tables)


def _decimal_sum(col_name: str) -> Column:
    return F.sum(col(col_name).cast("decimal(28,3)"))


def _metrics_to_control_totals(
    spark: SparkSession, metrics_by_job: dict[str, dict]
) -> DataFrame:
    rows = [
        {"job": job, "row_count": totals["rows"], "control_total": totals["quantity"]}
        for job, totals in metrics_by_job.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), "job string, row_count bigint, control_total double"
    )


def _control_totals(
    label_col: str, outputs: dict[str, tuple[DataFrame, Column]]
) -> DataFrame:
    totals = [
        df.agg(
            lit(name).alias(label_col),
            count("*").alias("row_count"),
            coalesce(total_expr.cast("double"), lit(0.0)).alias("control_total"),
        )
        for name, (df, total_expr) in outputs.items()
    ]
    return reduce(DataFrame.unionByName, totals)
