"""Query plan properties that determine whether a job scales on a cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tests.support import deliver, get_query_plan, settings, watching_plans
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports import prices, products, revenue
from tillhouse.schemas import ORDER_FEED
from tillhouse.silver.jobs import load_orders
from tillhouse.sources.extract import open_extract

NUM_ROWS = 300_000
# Scale thresholds down to the test data and disable auto-broadcast to simulate large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have the key `hot`."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 5000).cast("string"))
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(0, NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def extract(spark, data_dir):
    return open_extract(spark, str(data_dir / "sf0.001"))


def assert_no_skew(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 8


def get_final_plan(df) -> str:
    df.collect()
    return get_query_plan(df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_aggregated_table_splits_skewed_key(skewed, how):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert_no_skew(lookup_join(skewed, lookup_df, "key", how))


def test_running_totals_split_skewed_group(skewed):
    assert_no_skew(with_running_totals(skewed, ["id"], ["key"], place=lit(1)))


def test_reports_prune_columns_and_push_down_current_version_filter(extract):
    plan = get_query_plan(
        prices.price_band_sales(extract.order_fact, extract.product_dim)
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<stockcode:string,quantity:bigint>",
        "struct<stockcode:string,unitprice:decimal(10,3),eff_end_date:date>",
    }
    assert re.search(r"PushedFilters: .*EqualTo\(eff_end_date,2099-12-31\)", plan)


def test_total_revenue_reuses_per_country_exchange(extract):
    report_df = revenue.revenue_by_country(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )
    assert re.search(
        r"ReusedExchange .*\nOutput \[\d+\]: \[country", get_final_plan(report_df)
    )


def test_last_month_sales_pushes_down_date_filter(extract):
    plan = get_query_plan(products.compute_last_month_product_sales(extract.order_fact))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(invoicedate,", plan)


def test_order_load_shuffles_twice_with_large_dimensions(spark, stocked):
    for table, key_column in [
        (stocked.customer_dim(), "customerid"),
        (stocked.product_dim(), "stockcode"),
    ]:
        keys = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
        table.replace(table.read().limit(1).withColumn(key_column, keys))
    lines = [f"{i},11111,1,,{i}" for i in range(20_000)]
    deliver(stocked, ORDER_FEED, "2024-01-01 10:00", *lines, "1,X,1,,1")
    plans = []
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), watching_plans(plans.append):
        assert list(load_orders(stocked).values()) == [
            20_001,
            20_001,
            20_001,
            20_000,
            19_999,
            19_999,
        ]
    assert len(re.findall(r"\) Exchange\n", plans[-1])) == 2
