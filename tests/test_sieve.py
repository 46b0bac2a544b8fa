"""Bloom filters, and the order load that uses one to co-locate each invoice's lines."""

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, lit, nullif

from tests.support import deliver, make_df, rows, settings
from tillhouse.operators import sieve
from tillhouse.schemas import OPEN_END_DATE, ORDER_FEED, PRODUCT_DIM
from tillhouse.silver.jobs import load_orders

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(("words", "most_others"), [(sieve.WORDS, 10), (4, 9000)])
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(sieve, "WORDS", words)
    values_df = spark.range(10_000).withColumn(
        "value", nullif("id", lit(0)).cast("string")
    )
    bloom_filter = sieve.build_bloom_filter(values_df.filter("id < 1000"), "value")
    candidates_df = sieve.flag_candidates(
        values_df, "value", bloom_filter, "passes"
    ).filter("passes")
    assert bloom_filter.count() <= words
    assert candidates_df.filter("id < 1000").count() == 1000
    assert candidates_df.filter("id >= 1000").count() <= most_others


def test_silver_orders_are_compressed_and_clustered_by_invoice(spark, stocked):
    codes = [str(code) for code in range(11111, 11131)]
    stocked.product_dim().replace(
        make_df(
            PRODUCT_DIM,
            *[(code, "TIN", "2", "2023-01-01", OPEN_END_DATE) for code in codes],
        )
    )
    order_lines = [
        (str(invoice), code, 1, "1/1/2024 9:00", "1")
        for invoice in range(200)
        for code in codes
    ]
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        *[",".join(map(str, line)) for line in order_lines],
        "1,X,1,,1",
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        load_orders(stocked)
    silver_df = stocked.read_silver(ORDER_FEED)
    output_files = list(Path(stocked.silver_path(ORDER_FEED)).glob("part-*"))
    assert rows(silver_df) == sorted(order_lines)
    assert (
        len(output_files) > 1
        and silver_df.select("invoiceno", input_file_name()).distinct().count() == 200
    )
    assert sum(file.stat().st_size for file in output_files) < 10 * len(order_lines)


def test_known_stock_codes_are_accepted_when_bloom_filter_is_saturated(
    stocked, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    unmatched_lines = [f"1,X{i},1,,1" for i in range(500)]
    deliver(
        stocked,
        ORDER_FEED,
        "2024-01-01 10:00",
        "1,11111,1,,1",
        "1,11111,1,,1",
        "1,11111,2,,1",
        "1,,1,,1",
        *unmatched_lines,
    )
    assert list(load_orders(stocked).values()) == [504, 504, 503, 503, 2, 1]
    assert rows(stocked.read_silver(ORDER_FEED)) == [("1", "11111", 3, None, "1")]
