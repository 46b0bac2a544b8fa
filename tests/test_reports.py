"""Check the standard reports and their output files against hand-calculated results."""

import csv
from pathlib import Path

import pytest

from tests.support import make_df, rows
from tillhouse.reports import customers, jobs, prices
from tillhouse.schemas import CUSTOMER_DIM, ORDER_FACT, PRODUCT_DIM

OPEN_END_DATE = "2099-12-31"


def customer_dim(*customer_countries):
    return make_df(
        CUSTOMER_DIM,
        *[
            (customer_id, country, "", "", "2023-01-01", "2023-01-01")
            for customer_id, country in customer_countries
        ]
    )


def read_report_csv(warehouse, report_name) -> list[list[str]]:
    (file,) = Path(warehouse.result_path(report_name)).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


@pytest.fixture
def product_dim():
    return make_df(
        PRODUCT_DIM,
        ("cheaper", "TIN", "3", "2023-01-01", "2023-12-20"),
        ("cheaper", "TIN", "1.005", "2023-12-20", OPEN_END_DATE),
        ("dearer", "MUG", "1", "2023-01-01", "2023-12-20"),
        ("dearer", "MUG", "3", "2023-12-20", OPEN_END_DATE),
        ("dearer", "MUG", "3", "2023-12-20", OPEN_END_DATE),
        ("renamed", "CUP", "9", "2023-01-01", "2023-12-20"),
        ("renamed", "BEAKER", "2", "2023-12-20", OPEN_END_DATE),
        ("unsold", "VASE", "6", "2023-01-01", OPEN_END_DATE),
    )


@pytest.fixture
def order_fact():
    return make_df(
        ORDER_FACT,
        ("1", "cheaper", "a", 1, "2023-12-01 00:00"),
        ("2", "cheaper", "b", 1, None),
        ("3", "dearer", "c", 2, "2023-12-09 12:00"),
        ("4", "renamed", "unknown", 5, "2023-12-09 12:00"),
    )


@pytest.fixture
def loaded(warehouse, product_dim, order_fact):
    warehouse.customer_dim().replace(
        customer_dim(("a", "France"), ("b", "France"), ("c", "France"), ("c", "Spain"))
    )
    warehouse.product_dim().replace(product_dim)
    warehouse.order_fact().replace(order_fact)
    return warehouse


def test_tied_countries_share_a_rank():
    customers_df = customer_dim(
        *[(str(customer_id), country) for customer_id, country in enumerate("AAABBCCD")]
    )
    assert rows(customers.top_countries(customers_df, ranks=2)) == [
        ("A", 3),
        ("B", 2),
        ("C", 2),
    ]


def test_report_overwrites_previous_output(loaded):
    jobs.write_top_countries(loaded)
    loaded.customer_dim().replace(customer_dim(("a", "Côte, d'Azur")))
    jobs.write_top_countries(loaded)
    assert read_report_csv(loaded, "top_countries") == [
        ["country", "count_of_customers"],
        ["Côte, d'Azur", "1"],
    ]


def test_revenue_is_rounded_per_customer_and_written_in_descending_order(loaded):
    jobs.write_revenue_by_country(loaded)
    assert read_report_csv(loaded, "revenue_by_country") == [
        ["country", "revenue_contribution", "total_revenue", "contribution_percentage"],
        ["Spain", "6.0", "8.02", "74.813"],
        ["France", "2.02", "8.02", "25.187"],
    ]


def test_price_bands_use_rounded_mean_and_unsold_band_has_null_sales(loaded):
    jobs.write_price_band_sales(loaded)
    assert read_report_csv(loaded, "price_band_sales")[1:] == [
        ["Below avg value product", "3.0", "9", "7"],
        ["Avg value product", "3.0", "9", "2"],
        ["Above avg value product", "3.0", "9", ""],
    ]


def test_price_change_ranks_increases_first_and_uses_full_price_for_renamed_product(
    loaded,
):
    expected = [
        (1, "dearer", "MUG", 2.0),
        (1, "renamed", "BEAKER", 2.0),
        (2, "cheaper", "TIN", -1.995),
    ]
    assert rows(jobs.write_price_change_rank(loaded)) == expected


def test_price_drop_ranks_only_decreases_regardless_of_description(
    order_fact, product_dim
):
    price_drops_df = prices.price_drop_rank(order_fact, product_dim).select(
        "rank", "stockcode", "drop_diff"
    )
    assert rows(price_drops_df) == [(1, "renamed", 7.0), (2, "cheaper", 1.995)]
