"""Test detection of order lines that arrive before their customer or product, without shuffling the other lines."""

from tests.support import (
    make_df,
    get_query_plan,
    rows,
    settings,
    count_shuffles_with_column,
    watching_plans,
)
from tillhouse.schemas import ORDER_FEED
from tillhouse.silver.orders import filter_early_candidates


def test_lines_with_known_dimension_keys_are_filtered_out_without_shuffle(
    spark, stocked
):
    def make_order_line(invoice_no, stock_code, customer_id):
        return (
            str(invoice_no),
            stock_code,
            "1",
            None,
            customer_id,
            "2024-01-01 10:00:00",
        )

    unmatched_lines = [
        make_order_line(1, "11111", "9"),
        make_order_line(1, "11111", "9"),
        make_order_line(2, "22222", "1"),
        make_order_line(3, "22222", "9"),
    ]
    orders_df = make_df(
        ORDER_FEED.schema,
        *unmatched_lines,
        *[make_order_line(invoice_no, "11111", "1") for invoice_no in range(1000)]
    )
    plans = []
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_plans(plans.append):
        candidates_df = filter_early_candidates(orders_df, *stocked.dimensions())
        assert (
            count_shuffles_with_column(
                "invoiceno", get_query_plan(candidates_df), *plans
            )
            == 0
        )
    assert rows(candidates_df) == unmatched_lines
