"""Check shuffle counts per job and data volume per task."""

from pathlib import Path
from random import Random

from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import (
    deliver,
    make_df,
    rows,
    settings,
    count_shuffles_with_column,
    watching_plans,
)
from tillhouse.gold.jobs import replace_orders
from tillhouse.operators import graphs
from tillhouse.plans.nightly import run_jobs
from tillhouse.quality.feeds import monitor_deliveries
from tillhouse.schemas import ORDER_FEED, ORDER_FACT, SILVER_ORDERS
from tillhouse.session import apply_job_defaults


def sales(**quantities):
    """Build an order fact DataFrame with one row per quantity listed for each invoice."""
    return make_df(
        ORDER_FACT,
        *[
            (invoice, "11111", "1", qty, None)
            for invoice in quantities
            for qty in quantities[invoice]
        ],
    )


def test_silver_load_shuffles_orders_twice_with_auto_broadcast_disabled(spark, stocked):
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "1,11111,1,,1",
        "1,11111,1,,1",
        "1,11111,2,,1",
        "1,X,1,,1",
        "1,,1,,1",
    )
    plans = []
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_plans(plans.append):
        counts = run_jobs(stocked, ["order_silver_load"])["order_silver_load"]
    assert count_shuffles_with_column("invoiceno", *plans) == 2
    assert list(counts.values()) == [5, 5, 4, 4, 2, 1]
    assert rows(stocked.read_silver(ORDER_FEED)) == [("1", "11111", 3, None, "1")]


def test_initial_gold_load_shuffles_orders_once(stocked):
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "A,11111,1,1/31/2024 9:00,1",
        "A,11111,2,2/1/2024 9:00,1",
    )
    run_jobs(stocked, ["order_silver_load"])
    plans = []
    with watching_plans(plans.append):
        run_jobs(stocked, ["order_gold_load"])
    assert count_shuffles_with_column("invoiceno", *plans) == 1
    assert list(stocked.order_fact().folders) == ["2024-02"]
    assert rows(stocked.order_fact().read()) == [
        ("A", "11111", "1", 3, "2024-02-01 09:00:00")
    ]


def test_archive_landed_in_bronze_is_compressed_and_round_trips(warehouse):
    lines = [
        (str(invoice), "11111", "1", "1/1/2024 9:00", ' "a", b', "2024-01-01 10:00:00")
        for invoice in range(5000)
    ]
    archive_df = make_df(ORDER_FEED.schema, *lines)
    bronze = warehouse.bronze(ORDER_FEED)
    bronze.land(archive_df)
    assert sum(
        file.stat().st_size for file in Path(bronze.path).glob("*/part-*")
    ) < 10 * len(lines)
    assert rows(bronze.read()) == rows(archive_df)


def test_page_rank_iterations_do_not_shuffle_individual_edges(spark):
    num_leaves = 3 * graphs.LINKS_PER_ROW
    star_edges = [
        (*edge, 1)
        for leaf in range(1, num_leaves + 1)
        for edge in [(0, leaf), (leaf, 0)]
    ]
    plans = []
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_plans(plans.append):
        scores_df = graphs.page_rank(
            make_df("node int, partner int, weight bigint", *star_edges), damping=0.5
        )
    iteration_plans = [plan for plan in plans if "inflow" in plan]
    assert (
        iteration_plans and count_shuffles_with_column("weight", *iteration_plans) == 0
    )
    hub = scores_df.filter("node = 0").first()
    expected_score = (1 + 0.5 * num_leaves) / (1.5 * (num_leaves + 1))
    assert hub.partners == num_leaves and abs(hub.score / expected_score - 1) < 0.01


def test_load_into_externally_written_fact_shuffles_once(stocked, tmp_path):
    sales(A=[2], B=[7]).write.parquet(str(tmp_path / "elsewhere"))
    stocked.order_fact().adopt([str(tmp_path / "elsewhere")], ORDER_FACT)
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "A,11111,2,,1",
        "B,11111,1,,1",
        "C,11111,4,,1",
    )
    run_jobs(stocked, ["order_silver_load"])
    plans = []
    with watching_plans(plans.append):
        run_jobs(stocked, ["order_gold_load"])
    assert count_shuffles_with_column("invoiceno", *plans) == 1
    assert stocked.order_fact().is_kept_by_month
    assert rows(stocked.order_fact().read()) == rows(sales(A=[2], B=[8], C=[4]))


def test_order_correction_joins_only_rewritten_files_to_label_changes(stocked):
    invoice_dates = [("A", "2023-01-05"), ("B", "2023-02-05")]
    stocked.order_fact().replace(
        make_df(
            ORDER_FACT,
            *[
                (invoice, "11111", "1", 2, f"{day} 09:00:00")
                for invoice, day in invoice_dates
            ],
        )
    )
    changes_df = replace_orders(
        stocked,
        make_df(
            SILVER_ORDERS,
            *[(invoice, "11111", 3, "2/5/2023 9:00", "1") for invoice in "BC"],
        ),
    )
    assert rows(changes_df.select("invoiceno", "change")) == [
        ("A", "unchanged"),
        ("B", "updated"),
        ("C", "inserted"),
    ]
    written_and_retained_dfs = stocked.order_fact().read_written_and_kept()
    assert [rows(df.select("invoiceno")) for df in written_and_retained_dfs] == [
        [("B",), ("C",)],
        [("A",)],
    ]


def test_job_defaults_limit_input_partition_size_on_single_core(spark, tmp_path):
    hashed_keys_df = spark.range(0, 3_000_000, numPartitions=12).select(
        xxhash64("id").alias("key")
    )
    hashed_keys_df.write.parquet(str(tmp_path / "keys"))
    single_core_session = spark.newSession()
    single_core_session.conf.set("spark.sql.files.minPartitionNum", "1")
    apply_job_defaults(single_core_session)
    partition_counts = (
        single_core_session.read.parquet(str(tmp_path / "keys"))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) <= 1_000_000


def test_resent_rows_are_counted_without_self_join():
    first_batch = [("1", None), ("1", None), ("1,", "2")]
    second_batch = [("1", None), ("1", None), (None, "1"), ("1", ",2")]
    lines_by_hour = {10: first_batch, 11: second_batch, 13: [("1", None)]}
    lines = [
        (*line, None, None, None, f"2024-01-01 {hour}:00:00")
        for hour in lines_by_hour
        for line in lines_by_hour[hour]
    ]
    plans = []
    with watching_plans(plans.append):
        hourly_metrics = monitor_deliveries(
            make_df(ORDER_FEED.schema, *lines)
        ).collect()
    assert count_shuffles_with_column("invoiceno", *plans) == 0
    assert [(row.row_count, row.resent_rows) for row in sorted(hourly_metrics)] == [
        (3, 0),
        (4, 2),
        (0, 0),
        (1, 1),
    ]
