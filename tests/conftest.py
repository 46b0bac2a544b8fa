"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.extracts import (
    COUNTRY_API_RESPONSE,
    empty_tables,
    generate_edge_case_tables,
    write_extract,
)
from tests.support import make_df
from tillhouse.schemas import CUSTOMER_DIM, OPEN_END_DATE, PRODUCT_DIM
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Layers, Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
        # Use a time zone with daylight saving to expose unintended conversions of naive timestamps.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler, which costs more than it saves on small test data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), empty_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse containing only the country API response."""
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "countries.json").write_text(COUNTRY_API_RESPONSE)
    return Warehouse(spark, Layers.under(str(tmp_path)))


@pytest.fixture
def stocked(warehouse) -> Warehouse:
    """Return a warehouse seeded with customers 1 and 2 and product 11111."""
    customer_rows = [
        (customer_id, "France", "FRA", "Europe", "2023-01-01", "2023-01-01")
        for customer_id in "12"
    ]
    warehouse.customer_dim().replace(make_df(CUSTOMER_DIM, *customer_rows))
    warehouse.product_dim().replace(
        make_df(PRODUCT_DIM, ("11111", "TIN", "2", "2023-01-01", OPEN_END_DATE))
    )
    return warehouse
