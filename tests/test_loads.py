"""Incremental loads with late, duplicate and multi-file deliveries. Malformed rows are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import deliver, rows
from tillhouse.gold import jobs as gold
from tillhouse.plans.nightly import run_jobs
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED
from tillhouse.silver import jobs as silver
from tillhouse.sources.feed_folder import FeedFolder
from tillhouse.sources.receipts import BatchStateStore
from tillhouse.sources.warehouse import ValidationRules

OPEN_END_DATE = "2099-12-31"
JOBS_BY_FEED = {
    CUSTOMER_FEED: ["customer_silver_load", "customer_gold_load"],
    PRODUCT_FEED: ["product_silver_load", "product_gold_load"],
    ORDER_FEED: ["order_silver_load", "order_gold_load"],
}


def load(warehouse, feed, delivery_time, *lines, name="part"):
    deliver(warehouse, feed, delivery_time, *lines, name=name)
    return list(run_jobs(warehouse, JOBS_BY_FEED[feed]).values())


def load_unpartitioned_file(warehouse, feed, name, text):
    Path(warehouse.bronze(feed).path).mkdir(exist_ok=True)
    Path(warehouse.bronze(feed).path, name).write_text(text)
    return list(run_jobs(warehouse, JOBS_BY_FEED[feed]).values())


def stop(*_):
    raise InterruptedError


def collect_customers(warehouse):
    return rows(warehouse.customer_dim().read().drop("country_code", "region"))


def collect_prices(warehouse):
    return rows(
        warehouse.product_dim()
        .read()
        .select("stockcode", "eff_start_date", "eff_end_date", "unitprice")
    )


def collect_sales(warehouse):
    return rows(
        warehouse.order_fact().read().select("invoiceno", "quantity", "invoicedate")
    )


def test_customer_upsert_preserves_insert_date_and_ignores_stale_updates(warehouse):
    load(warehouse, CUSTOMER_FEED, "2024-01-01", "1,France", "2,France", "3,France")
    load(warehouse, CUSTOMER_FEED, "2024-01-05", "1,Spain", "2,France")
    load(warehouse, CUSTOMER_FEED, "2024-01-03", "1,EIRE", "4,EIRE")
    assert collect_customers(warehouse) == [
        ("1", "Spain", "2024-01-01", "2024-01-05"),
        ("2", "France", "2024-01-01", "2024-01-05"),
        ("3", "France", "2024-01-01", "2024-01-01"),
        ("4", "Ireland", "2024-01-03", "2024-01-03"),
    ]


def test_files_in_same_partition_are_cleansed_together(warehouse):
    load(warehouse, CUSTOMER_FEED, "2024-01-01", "1,Spain", "2,France")
    load(warehouse, CUSTOMER_FEED, "2024-01-01", "1,France", "2,Spain", name="second")
    assert rows(
        warehouse.read_silver(CUSTOMER_FEED).select("customerid", "country")
    ) == [("1", "Spain"), ("2", "Spain")]
    assert [customer[1] for customer in collect_customers(warehouse)] == [
        "Spain",
        "Spain",
    ]


def test_unpartitioned_files_with_same_delivery_date_are_cleansed_together(warehouse):
    files = [
        ("01", "a b+.csv", "1,Spain\n2,France"),
        ("02", "c.csv", "9,Spain"),
        ("01", "d.csv", "1,France\n3,France"),
    ]
    for day, name, lines in files:
        load_unpartitioned_file(
            replace(warehouse, delivered=f"2024-01-{day}"),
            CUSTOMER_FEED,
            name,
            f"customerid,country\n{lines}",
        )
    assert rows(
        warehouse.read_silver(CUSTOMER_FEED).select(
            F.day("delivery_date"), "customerid", "country"
        )
    ) == [
        (1, "1", "Spain"),
        (1, "2", "France"),
        (1, "3", "France"),
        (2, "9", "Spain"),
    ]
    assert list(BatchStateStore(warehouse, CUSTOMER_FEED).latest.files) == ["d.csv"]


def test_rows_with_wrong_field_count_or_invalid_date_are_quarantined_and_counted(
    warehouse,
):
    malformed_lines = [
        "22222,CANDLES,12,1.50,2024-01-01",
        "33333,MUG,2024-01-01",
        "44444,CUP,1,someday",
    ]
    text = "\n".join(
        [
            "stockcode,description,unitprice,delivery_date",
            "11111,TIN,1,2024-01-01",
            *malformed_lines,
        ]
    )
    assert load_unpartitioned_file(warehouse, PRODUCT_FEED, "a.csv", text)[0] == {
        "malformed": 3,
        "rows": 1,
    }
    assert collect_prices(warehouse) == [
        ("11111", "2024-01-01", OPEN_END_DATE, "1.000")
    ]
    assert rows(
        silver.malformed_rows_table(warehouse, PRODUCT_FEED).read().select("line_text")
    ) == list(zip(malformed_lines))


@pytest.mark.parametrize("quoted_line_breaks", [False, True])
def test_malformed_order_row_is_quarantined_and_counted(stocked, quoted_line_breaks):
    warehouse = replace(stocked, quoted_line_breaks=quoted_line_breaks)
    counts, _ = load(
        warehouse, ORDER_FEED, "2024-01-01 10:00", "1,11111,2,,1", "2,11111,2,,1,9"
    )
    assert (counts["malformed"], counts["input"]) == (1, 1)
    assert collect_sales(stocked) == [("1", 2, None)]


def test_corrected_file_overwrites_its_partition_and_can_be_reverted(warehouse):
    for country in ("France", "Spain", "France"):
        load(warehouse, CUSTOMER_FEED, "2024-01-01", f"1,{country}")
        assert collect_customers(warehouse) == [
            ("1", country, "2024-01-01", "2024-01-01")
        ]
    load(warehouse, CUSTOMER_FEED, "2024-01-01", "1,Unspecified")
    assert rows(warehouse.read_silver(CUSTOMER_FEED)) == []


def test_missing_gold_table_is_rebuilt_from_silver_or_bronze(warehouse, tmp_path):
    load(warehouse, CUSTOMER_FEED, "2024-01-01", "1,France")
    load(warehouse, CUSTOMER_FEED, "2024-01-02", "2,Spain")
    for gold_dir, jobs in {
        "from_silver": ["customer_gold_load"],
        "from_bronze": JOBS_BY_FEED[CUSTOMER_FEED],
    }.items():
        new_warehouse = replace(
            warehouse, layers=replace(warehouse.layers, gold=str(tmp_path / gold_dir))
        )
        assert list(run_jobs(new_warehouse, jobs).values()) == [{"rows": 2}] * len(jobs)
        assert collect_customers(new_warehouse) == collect_customers(warehouse)


def test_strict_customer_rules_validate_ids_and_timestamp_only_changes(warehouse):
    strict_warehouse = replace(
        warehouse,
        rules=ValidationRules(customer_id_pattern="[0-9]|x", stamp_changes_only=True),
    )
    load(
        strict_warehouse,
        CUSTOMER_FEED,
        "2024-01-01",
        "1,France",
        "2,France",
        "12,France",
    )
    load(strict_warehouse, CUSTOMER_FEED, "2024-01-02", "1,Spain", "2,France")
    expected = [
        ("1", "Spain", "2024-01-01", "2024-01-02"),
        ("2", "France", "2024-01-01", "2024-01-01"),
    ]
    assert collect_customers(strict_warehouse) == expected


def test_scd2_closes_only_changed_current_version_and_skips_write_when_unchanged(
    warehouse,
):
    load(warehouse, PRODUCT_FEED, "2024-01-01", "11111,TIN,1", "22222,MUG,1")
    load(warehouse, PRODUCT_FEED, "2024-01-02", "11111,TIN,2")
    load(warehouse, PRODUCT_FEED, "2024-01-03", "11111,TIN,1", "22222,MUG,1.00")
    assert collect_prices(warehouse) == [
        ("11111", "2024-01-01", "2024-01-02", "1.000"),
        ("11111", "2024-01-02", "2024-01-03", "2.000"),
        ("11111", "2024-01-03", OPEN_END_DATE, "1.000"),
        ("22222", "2024-01-01", OPEN_END_DATE, "1.000"),
    ]
    assert load(warehouse, PRODUCT_FEED, "2024-01-04", "11111,TIN,1") == [
        {"rows": 1},
        {"new_versions": 0, "rows": 4},
    ]
    assert warehouse.product_dim().version == 3


def test_late_product_delivery_loads_after_rollback(warehouse):
    deliver(warehouse, PRODUCT_FEED, "2024-01-01", "11111,TIN,1")
    load(warehouse, PRODUCT_FEED, "2024-01-05", "11111,TIN,5")
    with pytest.raises(ValueError, match="Roll it back"):
        load(warehouse, PRODUCT_FEED, "2024-01-03", "11111,TIN,3")
    gold.roll_back_products(warehouse, date(2024, 1, 2), replay=True)
    gold.load_products(warehouse)
    assert [version[1:] for version in collect_prices(warehouse)] == [
        ("2024-01-01", "2024-01-03", "1.000"),
        ("2024-01-03", "2024-01-05", "3.000"),
        ("2024-01-05", OPEN_END_DATE, "5.000"),
    ]


def test_rolled_back_delivery_can_be_resent(stocked):
    load(stocked, PRODUCT_FEED, "2024-01-05", "11111,TIN,5")
    prices_before_rollback = collect_prices(stocked)
    gold.roll_back_products(stocked, date(2024, 1, 4))
    assert collect_prices(stocked) == [("11111", "2023-01-01", OPEN_END_DATE, "2.000")]
    load(stocked, PRODUCT_FEED, "2024-01-05", "11111,TIN,5", name="again")
    assert collect_prices(stocked) == prices_before_rollback


def test_rollback_persists_across_later_loads(stocked):
    load(stocked, PRODUCT_FEED, "2024-01-05", "11111,TIN,500")
    gold.roll_back_products(stocked, date(2024, 1, 4))
    load(stocked, PRODUCT_FEED, "2024-01-06", "22222,MUG,1")
    load(stocked, PRODUCT_FEED, "2024-01-07", "22222,MUG,1")
    assert collect_prices(stocked) == [
        ("11111", "2023-01-01", OPEN_END_DATE, "2.000"),
        ("22222", "2024-01-06", OPEN_END_DATE, "1.000"),
    ]


def test_replace_same_day_overwrites_earlier_change(warehouse):
    same_day_warehouse = replace(
        warehouse, rules=ValidationRules(replace_same_day=True)
    )
    load(same_day_warehouse, PRODUCT_FEED, "2024-01-01", "11111,TIN,5", "22222,MUG,5")
    load(same_day_warehouse, PRODUCT_FEED, "2024-01-02", "11111,TIN,9", "22222,MUG,9")
    load(same_day_warehouse, PRODUCT_FEED, "2024-01-02", "11111,TIN,5", "22222,MUG,7.0")
    assert collect_prices(same_day_warehouse) == [
        ("11111", "2024-01-01", OPEN_END_DATE, "5.000"),
        ("22222", "2024-01-01", "2024-01-02", "5.000"),
        ("22222", "2024-01-02", OPEN_END_DATE, "7.000"),
    ]


def test_new_silver_column_propagates_to_product_dim(warehouse):
    load(warehouse, PRODUCT_FEED, "2024-01-01", "11111,TIN,1", "22222,MUG,1")
    deliver(warehouse, PRODUCT_FEED, "2024-01-02", "11111,TIN,1", "22222,MUG,1")
    silver.load_products(warehouse, {"Brand": when(col("description") == "TIN", "007")})
    assert gold.load_products(warehouse)["new_versions"] == 1
    assert rows(
        warehouse.product_dim().read().select("stockcode", "eff_start_date", "brand")
    ) == [
        ("11111", "2024-01-01", None),
        ("11111", "2024-01-02", "007"),
        ("22222", "2024-01-01", None),
    ]


def test_order_with_late_arriving_customer_loads_once_despite_interruption(
    stocked, monkeypatch
):
    jobs = ["order_parking", *JOBS_BY_FEED[ORDER_FEED]]
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "1,11111,1,,1",
        "2,11111,2,,new",
        "3,11111,3,,never",
    )
    assert run_jobs(stocked, jobs)["order_parking"] == {"released": 0, "waiting": 2}
    load(stocked, CUSTOMER_FEED, "2024-01-02", "new,Spain")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedFolder, "release", stop)
        run_jobs(stocked, jobs)
    assert run_jobs(stocked, jobs)["order_parking"] == {"released": 0, "waiting": 1}
    assert collect_sales(stocked) == [("1", 1, None), ("2", 2, None)]
    assert stocked.bronze(ORDER_FEED).read().count() == 4


def test_order_load_fails_without_dimensions(warehouse):
    deliver(warehouse, ORDER_FEED, "2024-01-01 10:00", "1,11111,1,1/1/2024 9:00,1")
    with pytest.raises(FileNotFoundError, match="customer_dim"):
        silver.load_orders(warehouse)


def test_order_merge_sums_quantities_and_rewrites_only_affected_partitions(stocked):
    existing_lines = [
        "1,11111,2,9/1/2023 8:26,1",
        "2,11111,2,10/1/2023 8:26,1",
        ",11111,2,never,1",
    ]
    load(stocked, ORDER_FEED, "2023-10-01 09:00", *existing_lines)
    october_partition = stocked.order_fact().folders["2023-10"]
    silver_counts, gold_counts = load(
        stocked,
        ORDER_FEED,
        "2023-12-01 09:00",
        "1,11111,3,12/1/2023 8:26,1",
        *existing_lines[1:],
        "3,X,1,,1",
    )
    assert list(silver_counts.values()) == [4, 4, 4, 4, 3, 3]
    assert gold_counts == {"rows": 3}
    assert collect_sales(stocked) == [
        (None, 2, None),
        ("1", 5, "2023-12-01 08:26:00"),
        ("2", 2, "2023-10-01 08:26:00"),
    ]
    assert stocked.order_fact().folders["2023-10"] == october_partition


def test_new_invoices_are_appended_without_rewriting_partition(stocked):
    load(stocked, ORDER_FEED, "2024-01-01 10:00", "1,11111,2,1/1/2024 9:00,1")
    files_before = stocked.order_fact().read().inputFiles()
    load(stocked, ORDER_FEED, "2024-01-01 11:00", "2,11111,3,1/1/2024 10:00,1")
    assert set(files_before) < set(stocked.order_fact().read().inputFiles())


def test_batch_merge_is_idempotent_regardless_of_file_name(stocked):
    lines = ["1,11111,2,1/1/2024 9:00,1", "1,11111,3,1/1/2024 9:30,1"]
    load(stocked, ORDER_FEED, "2024-01-01 10:00", *lines)
    assert list(run_jobs(stocked, JOBS_BY_FEED[ORDER_FEED]).values()) == [None, None]
    load(stocked, ORDER_FEED, "2024-01-01 11:00", "2,11111,1,,1")
    assert load(stocked, ORDER_FEED, "2024-01-01 12:00", *reversed(lines))[1] is None
    assert len(stocked.order_fact().marks) == 1
    assert collect_sales(stocked) == [("1", 5, "2024-01-01 09:30:00"), ("2", 1, None)]


def test_files_loaded_only_to_silver_reach_gold_with_next_batch(stocked):
    deliver(stocked, ORDER_FEED, "2024-01-01 10:00", "1,11111,2,,1")
    silver.load_orders(stocked)
    load(stocked, ORDER_FEED, "2024-01-01 11:00", "2,11111,3,,1")
    assert collect_sales(stocked) == [("1", 2, None), ("2", 3, None)]


def test_failure_after_publish_does_not_duplicate_batch(stocked, monkeypatch):
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "1,11111,2,1/1/2024 9:00,1",
        "1,11111,3,1/1/2024 9:30,1",
    )
    silver.load_orders(stocked)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchStateStore, "record", stop)
        gold.load_orders(stocked)
    load(stocked, ORDER_FEED, "2024-01-01 11:00", "2,11111,1,,1")
    assert collect_sales(stocked) == [("1", 5, "2024-01-01 09:30:00"), ("2", 1, None)]


def test_strict_order_rules_drop_invoice_conflicts_and_replace_orders(stocked):
    strict_warehouse = replace(
        stocked, rules=ValidationRules(drop_invoice_conflicts=True, replace_orders=True)
    )
    load(
        strict_warehouse,
        ORDER_FEED,
        "2024-02-01 10:00",
        "1,11111,20,2/1/2024 9:00,1",
        "2,11111,1,,1",
        "2,11111,1,,2",
    )
    load(strict_warehouse, ORDER_FEED, "2024-02-01 11:00", "1,11111,2,1/31/2024 9:00,1")
    assert collect_sales(strict_warehouse) == [("1", 2, "2024-01-31 09:00:00")]
