"""Test approximate aggregates and samples against exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import rand

from tests.support import connect_duckdb, rows
from tillhouse.quality import queries as quality
from tillhouse.quality.fact import sample_invoices
from tillhouse.reports import queries as reports
from tillhouse.sources.extract import FEED_TABLES, open_extract
from tillhouse.statements import statement


@pytest.fixture(params=["ordinary", "odd"])
def folder(request, data_dir, odd_extract) -> str:
    return odd_extract if request.param == "odd" else str(data_dir / "sf0.1")


def assert_close_counts(estimates, exact_counts):
    """Assert that at least 95% of estimates are within max(5%, 1) of the exact count, and all within max(15%, 3)."""
    errors = [
        (abs(estimate - count), count)
        for estimate, count in zip(estimates, exact_counts, strict=True)
    ]
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(0.15 * count, 3) for error, count in errors)


def test_one_and_three_month_active_customer_estimates_are_within_tolerance(
    spark, folder
):
    exact = connect_duckdb(folder).sql("""
        SELECT stockcode, (date_trunc('month', invoicedate) + to_months(back))::DATE::VARCHAR AS month,
            count(*) FILTER (back = 0) AS lines, count(DISTINCT customerid) FILTER (back = 0),
            count(DISTINCT customerid)
        FROM (SELECT *, unnest([0, 1, 2]) AS back FROM order_fact WHERE invoicedate IS NOT NULL)
        GROUP BY ALL HAVING lines > 0 ORDER BY ALL
    """)
    *expected, exact_counts, exact_counts_3m = zip(*exact.fetchall())
    *actual, estimates, estimates_3m = zip(
        *rows(reports.approx_active_customers(spark, folder))
    )
    assert actual == expected
    assert_close_counts(estimates, exact_counts)
    assert_close_counts(estimates_3m, exact_counts_3m)


def test_feed_profile_is_exact_except_for_distinct_counts(spark, folder):
    profile_queries = [f"""
        SELECT '{table}', day, '{field}', count(*), count(*) - count(text), max(length(text)), count(DISTINCT text)
        FROM (SELECT {feed.stamp}::DATE::VARCHAR AS day, if(trim({field}, ' ') = '', NULL, {field}) AS text
            FROM {table})
        GROUP BY day
        """ for feed, table in FEED_TABLES.items() for field in feed.fields]
    *expected, distinct_counts = zip(
        *sorted(
            connect_duckdb(folder).sql(" UNION ALL ".join(profile_queries)).fetchall()
        )
    )
    *actual, estimates = zip(*rows(quality.approx_feed_profile(spark, folder)))
    assert actual == expected
    assert_close_counts(estimates, distinct_counts)


def test_quantiles_are_invoice_values_within_rank_tolerance(spark, folder):
    invoices = connect_duckdb(folder).sql(f"""
        SELECT country, list(amount) FROM (
            SELECT country, sum(amount)::DOUBLE AS amount FROM ({statement("valued_lines")})
            WHERE invoiceno IS NOT NULL AND country IS NOT NULL GROUP BY invoiceno, customerid, country
        ) GROUP BY country ORDER BY country
    """)
    estimates = rows(reports.approx_invoice_value_quantiles(spark, folder))
    for (country, values), estimate in zip(invoices.fetchall(), estimates, strict=True):
        assert estimate[:2] == (country, len(values))
        for probability, quantile in zip([0.5, 0.9, 0.99], estimate[2:], strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / len(values)
                <= probability + 0.005
            )
            assert (
                sum(value <= quantile for value in values) / len(values)
                >= probability - 0.005
            )


def test_sample_contains_one_percent_of_whole_invoices_per_month(spark, folder):
    invoices = connect_duckdb(folder).sql("""
        SELECT invoiceno, date_trunc('month', max(invoicedate))::DATE::VARCHAR AS month, count(*), sum(quantity)
        FROM order_fact WHERE invoiceno IS NOT NULL GROUP BY invoiceno HAVING month IS NOT NULL
    """)
    population = set(invoices.fetchall())
    population_sizes = Counter(invoice[1] for invoice in population)
    sample = rows(quality.invoice_audit_sample(spark, folder))
    sample_sizes = Counter(invoice[1] for invoice in set(sample))
    assert sample_sizes == {
        month: math.ceil(size / 100) for month, size in population_sizes.items()
    }
    assert all(
        invoice[:4] in population
        and invoice[4] == population_sizes[invoice[1]] / sample_sizes[invoice[1]]
        for invoice in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    order_fact_df = open_extract(spark, str(data_dir / "sf0.01")).order_fact
    sample = rows(sample_invoices(order_fact_df))
    assert (
        rows(sample_invoices(order_fact_df.orderBy(rand(1)).repartition(5))) == sample
    )
    assert rows(sample_invoices(order_fact_df, seed=1)) != sample
