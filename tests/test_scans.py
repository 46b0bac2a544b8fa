"""Check table scan counts per run, and that metrics collected during a load match the written rows."""

import re

import pytest

from tests.support import deliver, make_df, rows, settings, watching_plans
from tillhouse.gold.jobs import LOADED_THROUGH
from tillhouse.plans.nightly import LOAD_JOBS, run_jobs
from tillhouse.plans.queries import warehouse_full_run
from tillhouse.reports.jobs import write_revenue_by_country
from tillhouse.schemas import (
    CUSTOMER_DIM,
    CUSTOMER_FEED,
    OPEN_END_DATE,
    ORDER_FACT,
    ORDER_FEED,
    PRODUCT_DIM,
    PRODUCT_FEED,
)
from tillhouse.sources.receipts import BatchStateStore

ORDER_LOADS = ["order_silver_load", "order_gold_load"]


def count_scans_with_column(column: str, *plans: str) -> int:
    """Count the file scans in `plans` that read `column`."""
    return sum(len(re.findall(rf"ReadSchema: .*[<,]{column}:", plan)) for plan in plans)


def test_full_run_does_not_rescan_orders_for_totals(spark, odd_extract):
    totals_df = warehouse_full_run(spark, odd_extract)
    plans = []
    with watching_plans(plans.append):
        assert len(totals_df.collect()) == 10
    assert count_scans_with_column("unitprice", *plans) == 2
    assert count_scans_with_column("quantity", *plans) == 0


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_order_totals_handle_nulls_and_duplicates(
    spark, stocked, tmp_path, broadcast_limit
):
    existing_rows = [("A", "11111", "1", 2, None)] * 2 + [
        (None, None, None, 7, None),
        ("B", "11111", "1", None, None),
    ]
    make_df(ORDER_FACT, *existing_rows).write.parquet(str(tmp_path / "elsewhere"))
    stocked.order_fact().adopt([str(tmp_path / "elsewhere")], ORDER_FACT)
    lines = [
        "A,11111,2,,1",
        ",11111,3,,1",
        ",11111,3,,1",
        ",11111,3.0,,1",
        "C,,1,,1",
        "C,11111,1,,",
        "C,11111,-4,,1",
    ]
    deliver(stocked, ORDER_FEED, "2024-01-01 10:00", *lines)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        run_jobs(stocked, ORDER_LOADS)
    batch_state = BatchStateStore(stocked, ORDER_FEED).latest
    assert rows(stocked.read_silver(ORDER_FEED).select("quantity")) == [(2,), (6,)]
    assert batch_state.silver_totals == {"rows": 2, "quantity": 8}
    assert rows(stocked.order_fact().read().select("quantity")) == [
        (None,),
        (2,),
        (6,),
        (7,),
    ]
    assert batch_state.gold_totals == {"rows": 4, "quantity": 15}


def test_order_totals_are_zero_when_all_lines_are_rejected(stocked):
    deliver(stocked, ORDER_FEED, "2024-01-01 10:00", "A,11111,2,,9")
    run_jobs(stocked, ORDER_LOADS)
    batch_state = BatchStateStore(stocked, ORDER_FEED).latest
    assert (
        batch_state.silver_totals
        == batch_state.gold_totals
        == {"rows": 0, "quantity": 0}
    )


def test_total_exceeding_64_bits_does_not_fail_load(stocked, tmp_path):
    make_df(
        ORDER_FACT, *[(invoice, "11111", "1", 2**62, None) for invoice in "ABCD"]
    ).write.parquet(str(tmp_path / "elsewhere"))
    stocked.order_fact().adopt([str(tmp_path / "elsewhere")], ORDER_FACT)
    deliver(stocked, ORDER_FEED, "2024-01-01 10:00")
    assert run_jobs(stocked, ORDER_LOADS)["order_gold_load"] == {"rows": 4}
    assert BatchStateStore(stocked, ORDER_FEED).latest.gold_totals["quantity"] == 2**64


def test_gold_loads_count_rows_without_rescanning_output(warehouse):
    existing_rows = [
        (customer_id, "France", "FRA", "Europe", "2023-01-01", "2023-01-01")
        for customer_id in ("1", "1", None)
    ]
    warehouse.customer_dim().replace(make_df(CUSTOMER_DIM, *existing_rows))
    versions = [
        (code, "TIN", "2", "2023-01-01", OPEN_END_DATE)
        for code in ("11111", "11111", None)
    ]
    warehouse.product_dim().replace(make_df(PRODUCT_DIM, *versions))
    deliver(
        warehouse,
        CUSTOMER_FEED,
        "2024-01-01",
        "1,Spain",
        "2,Spain",
        "2,Spain",
        ",Spain",
        "3,",
    )
    deliver(
        warehouse,
        PRODUCT_FEED,
        "2024-01-01",
        "11111,TIN,3",
        "11111,TIN,3",
        ",MUG,1",
        "22222,,1",
    )
    deliver(warehouse, PRODUCT_FEED, "2024-01-02", "22222,MUG,1")
    deliver(
        warehouse,
        ORDER_FEED,
        "2024-01-02 10:00",
        "A,11111,2,,1",
        "A,11111,2,,1",
        ",22222,1,,2",
        "B,11111,1,,",
    )
    plans = []
    with watching_plans(plans.append):
        counts = run_jobs(warehouse, LOAD_JOBS)
    assert not any(
        "SinglePartition" in plan and "Scan parquet" in plan for plan in plans
    )
    assert counts["customer_gold_load"] == {"rows": 3}
    assert counts["product_gold_load"] == {"new_versions": 2, "rows": 4}
    assert counts["order_gold_load"] == {"rows": 2}
    assert [table.read().count() for table in warehouse.gold_tables().values()] == [
        3,
        4,
        2,
    ]
    assert warehouse.product_dim().marks[LOADED_THROUGH] == "2024-01-02"


def test_empty_deliveries_publish_empty_gold_tables_with_zero_counts(warehouse):
    for feed in (CUSTOMER_FEED, PRODUCT_FEED):
        deliver(warehouse, feed, "2024-01-01")
    counts = run_jobs(warehouse, set(LOAD_JOBS) - set(ORDER_LOADS))
    assert counts["customer_gold_load"] == {"rows": 0}
    assert counts["product_gold_load"] == {"new_versions": 0, "rows": 0}
    assert [rows(dimension) for dimension in warehouse.dimensions()] == [[], []]


def test_revenue_and_grand_total_use_single_fact_scan(spark, warehouse):
    customer_countries = [
        ("1", "France"),
        ("1", "France"),
        ("2", "France"),
        ("2", "Spain"),
        ("3", None),
        (None, "Italy"),
    ]
    warehouse.customer_dim().replace(
        make_df(
            CUSTOMER_DIM,
            *[(*row, None, None, None, None) for row in customer_countries],
        )
    )
    prices = [("11111", "2"), ("11111", "2"), ("11111", "3"), (None, "9")]
    versions = [
        (code, "TIN", price, "2023-01-01", OPEN_END_DATE) for code, price in prices
    ]
    warehouse.product_dim().replace(make_df(PRODUCT_DIM, *versions))
    valid_lines = [
        ("11111", "1", 1),
        ("11111", "1", 1),
        ("11111", "2", 3),
        ("11111", "3", 5),
    ]
    lines_with_nulls = [("11111", None, 7), (None, "1", 7), ("11111", "2", None)]
    warehouse.order_fact().replace(
        make_df(
            ORDER_FACT,
            *[(None, *line, None) for line in valid_lines + lines_with_nulls],
        )
    )
    plans = []
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_plans(plans.append):
        report_df = write_revenue_by_country(warehouse)
    assert rows(report_df) == [
        (None, 10.0, 20.0, 50.0),
        ("France", 4.0, 20.0, 20.0),
        ("Spain", 6.0, 20.0, 30.0),
    ]
    assert count_scans_with_column("quantity", *plans) == 1
