"""Recurring report jobs. Each report reads from gold and overwrites its previous output as CSV with a header."""

from pyspark.sql import DataFrame

from tillhouse.reports import customers, prices, products, revenue
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.published import PublishedTable
from tillhouse.sources.warehouse import Warehouse


def write_top_countries(warehouse: Warehouse) -> DataFrame:
    report = customers.top_countries(warehouse.customer_dim().read_required())
    return _write(warehouse, "top_countries", report)


def write_revenue_by_country(warehouse: Warehouse) -> DataFrame:
    customer_dim, product_dim = warehouse.dimensions()
    report = revenue.revenue_by_country(
        warehouse.order_fact().read_required(), product_dim, customer_dim
    )
    return _write(warehouse, "revenue_by_country", report)


def write_price_band_sales(warehouse: Warehouse) -> DataFrame:
    product_dim = warehouse.product_dim().read_required()
    report = prices.price_band_sales(
        warehouse.order_fact().read_required(), product_dim
    )
    return _write(warehouse, "price_band_sales", report)


def write_price_change_rank(warehouse: Warehouse) -> DataFrame:
    product_dim = warehouse.product_dim().read_required()
    report = prices.price_change_rank(
        warehouse.order_fact().read_from_last_month(), product_dim
    )
    return _write(warehouse, "price_change_rank", report)


def write_price_drop_rank(warehouse: Warehouse) -> DataFrame:
    product_dim = warehouse.product_dim().read_required()
    report = prices.price_drop_rank(
        warehouse.order_fact().read_from_last_month(), product_dim
    )
    return _write(warehouse, "price_drop_rank", report)


def publish_buyer_summaries(warehouse: Warehouse) -> PublishedTable:
    """Publish HyperLogLog sketches for estimating distinct buyers over any range of months."""
    table = warehouse.result_table("buyer_summaries")
    table.replace(products.buyer_summaries(warehouse.order_fact().read_required()))
    return table


def _write(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Write the report as CSV and read it back, so that displaying it does not trigger recomputation."""
    write_csv(report, warehouse.result_path(name))
    return read_csv(warehouse.spark, warehouse.result_path(name), report.schema)
