"""Incremental sessionization of each customer's purchases.

A late line can extend a session or merge two, and each invoice must still count once. So a silver table stores
each customer's invoices by the minute, and a batch uses it to rebuild the sessions that its lines affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sessions import with_session_start
from tillhouse.sources.published import PublishedTable, month_label, months_spanned
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import each_batch_of_new_lines, is_dated_sale
from tillhouse.streaming.batches import Batch, on_staged_rows

CUSTOMER_SESSIONS_SCHEMA = (
    "customerid string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "invoices bigint, line_count bigint, units bigint"
)


def customer_sessions_table(warehouse: Warehouse) -> PublishedTable:
    return warehouse.result_table(
        "customer_sessions", CUSTOMER_SESSIONS_SCHEMA, month_of="session_end"
    )


def track_customer_sessions(
    warehouse: Warehouse, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain customer sessions. A session ends after more than `gap_minutes` of inactivity."""

    def rebuild_sessions(batch: Batch) -> None:
        activity = warehouse.silver_table("customer_activity", month_of="invoice_ts")
        batch.append_to(activity, batch.rows)
        sessions = customer_sessions_table(warehouse)
        with staged(
            warehouse.spark, _get_spans_to_rebuild(batch.rows, sessions, gap_minutes)
        ) as spans:
            months = months_spanned(spans, "since", "until")
            rebuilt = _build_sessions(
                _filter_by_spans(
                    activity.read(months), "invoice_ts", spans, "left_semi"
                ),
                gap_minutes,
            )
            batch.rewrite(
                sessions,
                months,
                lambda existing: _filter_by_spans(
                    existing, "session_end", spans, "left_anti"
                ).unionByName(rebuilt),
            )

    process_batch = on_staged_rows(
        warehouse, rebuild_sessions, prepare=_aggregate_invoice_activity
    )
    return each_batch_of_new_lines(
        warehouse, "customer_sessions", is_dated_sale(), process_batch
    )


def _aggregate_invoice_activity(sales: DataFrame) -> DataFrame:
    invoices = sales.groupBy("customerid", "invoice_ts", "invoiceno")
    return invoices.agg(count("*").alias("line_count"), F.sum("units").alias("units"))


def _get_spans_to_rebuild(
    new_activity: DataFrame, sessions: PublishedTable, gap_minutes: int
) -> DataFrame:
    """Return the time span of new activity per customer and month, extended to fully cover the affected sessions."""
    gap = make_dt_interval(mins=lit(gap_minutes))
    spans = (
        new_activity.groupBy("customerid", month_start("invoice_ts"))
        .agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
        .select("customerid", "first", "last")
    )
    (earliest_month,) = new_activity.select(
        month_label(F.min("invoice_ts") - gap)
    ).first()
    recent_sessions = sessions.read(
        [month for month in sessions.folders if month >= earliest_month]
    )
    within_gap = (col("session_end") >= col("first") - gap) & (
        col("session_start") <= col("last") + gap
    )
    affected_sessions = lookup_join(
        recent_sessions, spans, "customerid", where=within_gap
    )
    return (
        spans.unionByName(affected_sessions, allowMissingColumns=True)
        .groupBy("customerid", "first", "last")
        .agg(
            least("first", F.min("session_start")).alias("since"),
            greatest("last", F.max("session_end")).alias("until"),
        )
        .select("customerid", "since", "until")
    )


def _filter_by_spans(
    df: DataFrame, time_col: str, spans: DataFrame, how: str
) -> DataFrame:
    """Return the rows whose `time_col` falls inside (semi join) or outside (anti join) their customer's spans."""
    return lookup_join(
        df,
        spans,
        "customerid",
        how,
        where=col(time_col).between(col("since"), col("until")),
    )


def _build_sessions(activity: DataFrame, gap_minutes: int) -> DataFrame:
    return (
        with_session_start(activity, "customerid", "invoice_ts", gap_minutes)
        .groupBy("customerid", "session_start")
        .agg(
            F.max("invoice_ts").alias("session_end"),
            count_distinct("invoiceno").alias("invoices"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
    )
