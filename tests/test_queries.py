"""Compare each query with its reference SQL on ordinary, edge-case and empty data."""

import re
from functools import partial

import pytest

from tests.support import (
    Result,
    assert_same_result,
    connect_duckdb,
    side_by_side,
    watching_plans,
)
from tillhouse.catalog import get_all_queries, get_query_summary
from tillhouse.gold import customers
from tillhouse.statements import has_statement, statement

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]

UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)"
)
UNSCALABLE_PLAN_PATTERN = (
    f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{UNPARTITIONED_WINDOW_PATTERN}"
)


def assert_scales(plan: str) -> None:
    match = re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert not match, f"a plan holds {match[0]}"


@pytest.fixture(scope="module", autouse=True)
def plan_guard():
    with watching_plans(assert_scales):
        yield


def test_plan_guard_detects_cross_join_inside_load(spark, odd_extract, monkeypatch):
    monkeypatch.setattr(
        customers,
        "upsert_customers",
        lambda target_df, _: target_df.crossJoin(spark.range(2)),
    )
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        QUERIES["customer_gold_load"](spark, odd_extract)


@pytest.fixture(scope="module")
def extracts(data_dir, odd_extract, empty_extract):
    return {
        "ordinary": str(data_dir / "sf0.001"),
        "odd": odd_extract,
        "empty": empty_extract,
    }


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Yield futures for the query results needed by this module's selected tests."""

    def run_query(name, extract):
        return Result.of(QUERIES[name](spark, extracts[extract]))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    with side_by_side(
        {(case["name"], case["extract"]): partial(run_query, **case) for case in cases}
    ) as futures:
        yield futures


@pytest.mark.parametrize("extract", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, extracts, name, extract):
    expected = Result.of_sql(connect_duckdb(extracts[extract]), statement(name))
    assert (
        expected.rows or extract != "odd"
    ), "the odd extract must give every query something to find"
    assert_same_result(results[name, extract].result(), expected)


@pytest.mark.parametrize("extract", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_zero_totals_on_empty_input(
    results, name, extract
):
    for row in results[name, extract].result().rows:
        assert (row.row_count, row.control_total) == (0, 0.0)


def test_every_query_has_summary():
    assert all(get_query_summary(query).endswith(".") for query in QUERIES.values())
