"""Incrementally match returns to sales made in the preceding 24 hours.

Either side may arrive first and arbitrarily late, so a silver table stores all sales and returns by month. A batch
rematches only the purchase keys (customer and product) that it contains and that have a return in nearby months.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.returns import PURCHASE_KEY, movements, quick_returns
from tillhouse.sources.published import PublishedTable, month_label, months_spanned
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import each_batch_of_new_lines
from tillhouse.streaming.batches import Batch, on_staged_rows

QUICK_RETURNS_SCHEMA = (
    "invoiceno string, stockcode string, customerid string, returned_at timestamp_ntz, "
    "returned_units bigint, last_sold_at timestamp_ntz, sold_units bigint"
)


def quick_returns_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table(
        "quick_returns", QUICK_RETURNS_SCHEMA, month_of="returned_at"
    )


def track_quick_returns(warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of returns whose product was sold to the same customer in the preceding 24 hours."""
    day = to_date("invoice_ts")

    def rematch_returns(batch: Batch) -> None:
        movements_table = warehouse.silver_table(
            "stock_movements", month_of="invoice_ts"
        )
        batch.append_to(movements_table, batch.rows)
        # A line affects returns until the next day, and a month's first returns can match the previous month's sales.
        months = months_spanned(batch.rows, day, day + 1)
        candidates = movements_table.read(
            months_spanned(batch.rows, month_start(day) - 1, day + 1)
        )
        return_keys = (
            candidates.filter(isnotnull("returned")).select(*PURCHASE_KEY).distinct()
        )
        affected_keys = lookup_join(
            batch.rows.select(*PURCHASE_KEY), return_keys, PURCHASE_KEY, "left_semi"
        ).distinct()
        with (
            staged(warehouse.spark, affected_keys) as staged_keys,
            # Stage this small set of movements because matching reads it three times.
            staged(
                warehouse.spark,
                lookup_join(candidates, staged_keys, PURCHASE_KEY, "left_semi"),
            ) as staged_movements,
        ):
            matched = quick_returns(staged_movements)
            updates = matched.filter(month_label("returned_at").isin(months))
            batch.rewrite(
                quick_returns_table(warehouse),
                months,
                lambda existing: lookup_join(
                    existing, staged_keys, PURCHASE_KEY, "left_anti"
                ).unionByName(updates),
            )

    process_batch = on_staged_rows(warehouse, rematch_returns, prepare=movements)
    return each_batch_of_new_lines(
        warehouse, "quick_returns", isnotnull("customerid"), process_batch
    )
