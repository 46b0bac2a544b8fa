"""Check the silver cleansing rules on small synthetic datasets."""

import pytest
from pyspark.sql.functions import to_date

from tests.extracts import COUNTRY_REFERENCE_ROWS
from tests.support import make_df, rows
from tillhouse.quality.countries import find_unmatched_countries
from tillhouse.schemas import (
    COUNTRIES,
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    SILVER_ORDERS,
)
from tillhouse.silver import customers, jobs, orders, parking, products
from tillhouse.silver.categories import categorize

DAY = "2024-01-01"


def make_delivery(feed, *records):
    return make_df(feed.schema, *[(*row, DAY) for row in records])


def collect_without_delivery_date(df):
    return rows(df.drop("delivery_date"))


@pytest.fixture
def countries():
    return make_df(COUNTRIES, *COUNTRY_REFERENCE_ROWS)


@pytest.fixture
def dimensions():
    """Return customer and product dimensions, each with a duplicate row that must not fan out order lines."""
    versions = [
        ("11111", "2099-12-31"),
        ("11111", "2099-12-31"),
        ("22222", "2023-01-01"),
    ]
    return make_df("customerid string", ("1",), ("1",)), make_df(
        "stockcode string, eff_end_date date", *versions
    )


def test_customer_deduplication_keeps_max_country_by_source_spelling(countries):
    bronze_df = make_delivery(
        CUSTOMER_FEED,
        *[("1", "France"), (" 1", "Spain "), ("1", "Spain"), ("01", "USA")],
        *[
            ("2", "EIRE"),
            ("2", "France"),
            ("3", "France"),
            ("3", "Unspecified"),
            ("4", " "),
            (None, "France"),
        ],
    )
    valid_df = customers.cleanse_customers(bronze_df, countries).select(
        "customerid", "country", "country_code"
    )
    assert rows(valid_df) == [
        ("01", "United States", "USA"),
        ("1", "Spain", "ESP"),
        ("2", "France", "FRA"),
    ]
    assert collect_without_delivery_date(
        customers.get_rejected_customers(bronze_df, countries).drop("copies")
    ) == [
        (None, "France", "missing_id"),
        ("1", "France", "outranked"),
        ("2", "EIRE", "outranked"),
        ("3", "France", "outranked"),
        ("3", "Unspecified", "unknown_country"),
        ("4", " ", "missing_country"),
    ]


def test_unmatched_country_gets_closest_suggestion_within_edit_distance_two(countries):
    names = ["Ixeland", "SPAIN", "Cote d'Azur", "Franconia", "EIRE"]
    unmatched_df = find_unmatched_countries(
        make_delivery(CUSTOMER_FEED, *[("1", name) for name in names]), countries
    )
    assert rows(unmatched_df.select("country", "suggestion", "distance")) == [
        ("Cote d'Azur", "Côte, d'Azur", 2),
        ("Franconia", None, None),
        ("Ixeland", "Iceland", 1),
        ("SPAIN", "Spain", 0),
    ]


def test_product_deduplication_keeps_max_code_per_description_and_min_description_per_code():
    bronze_df = make_delivery(
        PRODUCT_FEED,
        *[
            ("10001", "TEA COSY", "1.56"),
            ("10001", None, "1.52"),
            ("10001", "a note", "1"),
        ],
        *[("20001A", "OAK TRAY", "1.56"), ("20002A", ' "OAK TRAY"', "1.52")],
        *[("30001", "BISCUIT TIN", "2.31"), ("30001", "STORAGE TIN", "1.05")],
        *[
            ("40001", "MUG", "10.5"),
            ("40001", "MUG", "9.5"),
            ("40001", "MUG", "9.5"),
            ("40001", "MUG", "?"),
        ],
        ("POST", "POSTAGE", "18"),
    )
    assert collect_without_delivery_date(products.cleanse_products(bronze_df)) == [
        ("10001", "TEA COSY", "1.560"),
        ("20002A", "OAK TRAY", "1.520"),
        ("30001", "BISCUIT TIN", "2.310"),
        ("40001", "MUG", "9.500"),
    ]


def test_only_strict_rules_validate_format_and_price_before_deduplication():
    bronze_df = make_delivery(
        PRODUCT_FEED,
        ("11112", "TIN", "0"),
        ("11111", "TIN", "2"),
        ("x12345-y", "MUG", "1"),
    )
    assert collect_without_delivery_date(products.cleanse_products(bronze_df)) == [
        ("x12345-y", "MUG", "1.000")
    ]
    assert collect_without_delivery_date(
        products.cleanse_products_strictly(bronze_df)
    ) == [("11111", "TIN", "2.000")]
    rejected_df = products.get_rejected_products(bronze_df).select(
        "stockcode", "reason"
    )
    assert rows(rejected_df) == [("11111", "description_taken"), ("11112", "bad_price")]


def test_category_lists_common_words_in_order_of_min_description():
    expected = [
        ("10001", "SILK  RED FAN", "1000", "FAN RED"),
        ("10002", "FAN OF RED PAPER", "1000", "FAN RED"),
        ("20001A", "TIN", "20001", "TIN"),
        ("20001B", "MUG", "20001", "MUG"),
        ("30001", "SET OF SET", "3000", "SET OF"),
    ]
    assert (
        rows(
            categorize(
                make_df(
                    "stockcode string, description string",
                    *[row[:2] for row in expected],
                )
            )
        )
        == expected
    )


def test_order_lines_are_deduplicated_and_rejection_counts_reconcile(dimensions):
    valid_lines = [
        ("9", "11111", quantity, "soon", "1") for quantity in ("6", "6", "6.0", "2.9")
    ]
    invalid_lines = [
        ("9", "11111", quantity, "soon", "1")
        for quantity in ("-1", "0.5", "abc", "abc")
    ]
    invalid_lines += [
        ("9", "11111", "1", "soon", None),
        ("9", "11111", "1", "soon", " 1"),
        ("9", "22222", "1", "soon", "1"),
    ]
    bronze_df = make_delivery(ORDER_FEED, *valid_lines, *invalid_lines)
    assert rows(orders.cleanse_orders(bronze_df, *dimensions)) == [
        ("9", "11111", 14, "soon", "1")
    ]
    unknown_keys = orders.find_unknown_keys(bronze_df, *dimensions)
    validated_df = orders.with_rejection_reason(
        orders.deduplicate_lines(bronze_df), unknown_keys
    )
    assert [
        stage[2]
        for stage in rows(
            orders.build_quality_funnel(
                orders.validate_and_aggregate(bronze_df, unknown_keys)
            )
        )
    ] == [11, 6, 5, 4, 3, 1]
    assert dict(
        rows(orders.get_rejected_lines(validated_df).groupBy("reason").sum("copies"))
    ) == {
        "unreadable_quantity": 2,
        "non_positive_quantity": 2,
        "missing_customer": 1,
        "unknown_customer": 1,
        "unknown_product": 1,
    }


def test_invoice_with_multiple_customers_is_quarantined_once(warehouse):
    conflicting_lines = [("9", "11111", 1, None, "1"), ("9", "22222", 1, None, "2")]
    null_invoice_lines = [(None, "11111", 1, None, "1"), (None, "11111", 1, None, "2")]
    for _ in range(2):
        valid_df = jobs.quarantine_invoice_conflicts(
            warehouse, make_df(SILVER_ORDERS, *conflicting_lines, *null_invoice_lines)
        )
    assert rows(valid_df) == null_invoice_lines
    assert (
        rows(warehouse.quarantine_table("invoice_conflicts").read())
        == conflicting_lines
    )


def test_parked_line_is_released_to_bronze_when_customer_arrives(warehouse, dimensions):
    lines_df = orders.deduplicate_lines(
        make_delivery(
            ORDER_FEED,
            *[("9", "11111", "1", "soon", customer_id) for customer_id in "123"],
        )
    )
    empty_products_df = make_df("stockcode string, delivery_date date")
    for new_customers in [[], [("2", "2024-01-05")], [("2", "2024-01-05")]]:
        silver_customers_df = make_df(
            "customerid string, delivery_date date", *new_customers
        )
        parking.park_early_orders(
            warehouse,
            orders.find_early_lines(
                lines_df, *dimensions, silver_customers_df, empty_products_df
            ),
        )
    released_df = (
        warehouse.bronze(ORDER_FEED)
        .read()
        .select("customerid", to_date("delivered_at").alias("day"))
    )
    assert rows(released_df) == [("2", "2024-01-05")]
    pending_df = warehouse.quarantine_table("waiting_orders").read()
    assert rows(pending_df.select("customerid", "waiting_for")) == [("3", "customer")]
