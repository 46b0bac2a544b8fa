"""Queries that replay an extract's archived feed through a stream as CSV files and return its output table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports.sales import cast_to_double
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED, Feed
from tillhouse.sources.extract import DIMENSIONS, GOLD_TABLES, Extract, open_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, dashboards, returns, sessions
