"""Queries that train and evaluate the models on an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from tillhouse.gold.products import current_products
from tillhouse.learning import customers, demand, descriptions
from tillhouse.operators.grouping import max_row_per_key
from tillhouse.reports.customers import compute_rfm_measures
from tillhouse.schemas import PRODUCT_FEED
from tillhouse.silver.products import cleanse_products
from tillhouse.sources.extract import open_extract


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue.

    Returns one row per purchasing customer. Segment 1 has the lowest spend and segment 5 the highest.
    """
    extract = open_extract(spark, folder)
    return customers.segment_customers(
        compute_rfm_measures(extract.order_fact, extract.product_dim)
    )


def repeat_purchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict repeat purchases over a holdout of the last 90 days, alongside the actual outcomes.

    Returns one row per customer who bought before the holdout, with a `probability` based only on earlier data.
    """
    return customers.predict_repeat_purchases(open_extract(spark, folder).order_fact)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each product's units over a holdout of the last four weeks, alongside actual sales.

    Returns one row per product sold before the holdout. `previous_units`, from the preceding four weeks, is the naive
    baseline.
    """
    return demand.forecast_demand(open_extract(spark, folder).order_fact)


def price_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate prices from descriptions for a holdout of stock codes whose fifth character is 0 or 5.

    The model is trained on all other codes, so the actual prices beside the estimates show its out-of-sample accuracy.
    """
    products_df = current_products(open_extract(spark, folder).product_dim)
    is_holdout = substring("stockcode", 5, 1).isin("0", "5")
    return descriptions.estimate_prices(
        products_df.filter(~is_holdout), products_df.filter(is_holdout)
    )


def learned_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Learn categories that span code ranges, from each stock code's latest cleansed description.

    Returns one row per stock code, with its `learned_category`, the common-word rule's `product_category`, a
    `confidence` from 0 to 1, and the number of products and product codes in the category.
    """
    cleansed_df = cleanse_products(open_extract(spark, folder).feed(PRODUCT_FEED))
    return descriptions.learn_categories(
        max_row_per_key(cleansed_df, ["stockcode"], "delivery_date")
    )
