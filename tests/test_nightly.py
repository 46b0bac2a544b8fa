"""End-to-end warehouse runs, with the jobs' SQL statements executed in sequence as the reference."""

from functools import partial

import pytest

from tests.support import Result, connect_duckdb, deliver, side_by_side
from tillhouse.plans import queries
from tillhouse.plans.nightly import run_jobs
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED
from tillhouse.sources.extract import GOLD_TABLES
from tillhouse.statements import statement

CONTROL_TOTALS = {
    **dict.fromkeys(
        ["customer_silver_load", "customer_gold_load", "customer_dim"],
        "count(DISTINCT country)",
    ),
    **dict.fromkeys(
        ["product_silver_load", "product_gold_load", "product_dim"], "sum(unitprice)"
    ),
    **dict.fromkeys(
        ["order_silver_load", "order_gold_load", "order_fact"], "sum(quantity)"
    ),
    "top_countries": "sum(count_of_customers)",
    "revenue_by_country": "sum(revenue_contribution)",
    "price_band_sales": "sum(sales_by_product_group)",
    "price_change_rank": "sum(drop_diff)",
}
GOLD_TABLE_BY_JOB = dict(
    zip(
        ["customer_gold_load", "product_gold_load", "order_gold_load"],
        GOLD_TABLES,
        strict=True,
    )
)


def run_jobs_in_sql(connection, jobs) -> None:
    """Materialize each job's output as a table named after it, exposing updated gold tables to later jobs."""
    for job in jobs:
        connection.execute(f"CREATE TABLE {job} AS {statement(job)}")
        if job in GOLD_TABLE_BY_JOB:
            connection.execute(
                f"CREATE OR REPLACE VIEW {GOLD_TABLE_BY_JOB[job]} AS FROM main.{job}"
            )


def compute_control_totals(connection, tables) -> list[tuple]:
    selects = [
        f"SELECT '{name}', count(*), coalesce({CONTROL_TOTALS[name]}, 0)::DOUBLE FROM {name}"
        for name in tables
    ]
    return connection.sql(" UNION ALL ".join(selects)).fetchall()


@pytest.fixture(scope="module")
def results(spark, odd_extract):
    def run_query(query):
        return Result.of(query(spark, odd_extract))

    pipeline_queries = [
        queries.warehouse_full_run,
        queries.warehouse_first_load,
        queries.warehouse_restart,
    ]
    with side_by_side(
        {query: partial(run_query, query) for query in pipeline_queries}
    ) as futures:
        yield futures


def test_job_failure_skips_only_downstream_jobs(warehouse, tmp_path):
    deliver(warehouse, CUSTOMER_FEED, "2024-01-01", "1,France")
    deliver(warehouse, ORDER_FEED, "2024-01-01 10:00", "1,11111,1,1/1/2024 9:00,1")
    with pytest.raises(FileNotFoundError, match="bronze/products") as exc_info:
        run_jobs(warehouse)
    assert (
        "Jobs not run: product_gold_load, order_silver_load, order_gold_load"
        in exc_info.value.__notes__[0]
    )
    assert [path.name for path in (tmp_path / "gold").iterdir()] == ["customer_dim"]
    assert [path.name for path in (tmp_path / "results").iterdir()] == ["top_countries"]
