"""Models must outperform simple baselines on holdout data, which must never leak into training."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import connect_duckdb, make_df, rows, side_by_side
from tillhouse.catalog import get_package_queries
from tillhouse.learning import descriptions
from tillhouse.schemas import ORDER_FACT, PRODUCT_DIM
from tillhouse.statements import statement

MODEL_QUERIES = get_package_queries("learning")
ORDERS_WITH_AGE_SQL = "(SELECT *, max(invoicedate::DATE) OVER () - invoicedate::DATE AS age FROM order_fact)"


@pytest.fixture(scope="module")
def folders(data_dir, odd_extract):
    return {"large": str(data_dir / "sf0.1"), "odd": odd_extract}


@pytest.fixture(scope="module")
def learned(spark, folders):
    def run_query(name, extract):
        return MODEL_QUERIES[name](spark, folders[extract]).toArrow().to_pandas()

    actions = {
        (name, extract): partial(run_query, name, extract)
        for name in MODEL_QUERIES
        for extract in folders
    }
    with side_by_side(actions) as futures:
        yield lambda name, extract="large": futures[name, extract].result()


@pytest.fixture(scope="module")
def exact(folders):
    def run_sql(sql, extract="large"):
        relation = connect_duckdb(folders[extract]).sql(sql)
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)

    return run_sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_segments_are_compact_and_ordered_by_revenue(learned, exact):
    customers = exact(statement("customer_rfm_scores")).merge(
        learned("customer_segments"), how="outer", validate="1:1"
    )
    log_features = np.log1p(customers[["recency_days", "invoices", "revenue"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment, dropna=False).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("revenue").index) == [1, 2, 3, 4, 5]
    assert (
        squared_distances[customers.index, customers.segment - 1].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.segment - 1).mean() >= 0.95


def test_forecast_outperforms_previous_four_weeks_baseline(learned, exact):
    sales = exact(f"""
        SELECT stockcode, sum(if(age < 28, quantity, 0)) AS actual_units,
            sum(if(age BETWEEN 28 AND 55, quantity, 0)) AS previous_units
        FROM {ORDERS_WITH_AGE_SQL} GROUP BY ALL HAVING max(age) >= 28
    """)
    forecasts = learned("product_demand_forecast")
    assert len(sales.merge(forecasts)) == len(sales) == len(forecasts)
    assert (forecasts.forecast_units >= 0).all()
    errors = (
        forecasts[["forecast_units", "previous_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.97 * errors.previous_units


def test_price_from_description_outperforms_mean_baseline(learned, exact):
    products = exact(statement("current_products"))
    holdout_mask = products.stockcode.str[4].isin(["0", "5"])
    predictions = learned("price_from_description")
    assert (
        len(products[holdout_mask].merge(predictions))
        == holdout_mask.sum()
        == len(predictions)
    )
    actual = np.log(predictions.unitprice.astype(float))
    baseline = np.log(products.unitprice[~holdout_mask].astype(float)).mean()
    assert np.linalg.norm(
        np.log(predictions.predicted_price) - actual
    ) <= 0.8 * np.linalg.norm(baseline - actual)


def test_learned_categories_have_low_cardinality_and_span_product_codes(learned):
    products = learned("learned_product_categories")
    assert products.stockcode.is_unique
    assert (
        products.learned_category.nunique() < products.product_category.nunique() / 10
    )
    assert (products.category_codes > 1).mean() > 0.95


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_edge_case_data_produces_finite_results(learned, name):
    result = learned(name, "odd")
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_similar_products_share_category_regardless_of_stock_code():
    categories = ["MUG", "NAPKIN RING", "VASE"]
    expected = {
        (
            f"{10000 + family}{variant}",
            f"RANGE{family} {colour} {['OAK', 'TIN'][family % 2]} {category}",
        ): category
        for family, category in enumerate(categories * 4)
        for variant, colour in zip("AB", ["RED", "BLUE"], strict=True)
    }
    expected["20000", "MUG RANGE1 RED TIN"] = "MUG"
    result_df = descriptions.learn_categories(
        make_df("stockcode string, description string", *expected)
    )
    assert {
        (row.stockcode, row.description): row.learned_category
        for row in result_df.collect()
    } == expected
