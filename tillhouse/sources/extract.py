"""Query inputs: an extract, or a live warehouse exposed through the same interface.

An extract is a folder with one Parquet table per archived feed and per stored gold table. Analyses read it directly.
Loads run in a separate scratch warehouse, so the extract is never modified.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.text import empty_as_null
from tillhouse.schemas import Feed
from tillhouse.session import apply_job_defaults, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.country_documents import read_country_documents
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Layers, Warehouse

FEED_TABLES = {
    schemas.CUSTOMER_FEED: "customer_feed",
    schemas.PRODUCT_FEED: "product_feed",
    schemas.ORDER_FEED: "order_feed",
}
GOLD_TABLES = {
    "customer_dim": schemas.CUSTOMER_DIM,
    "product_dim": schemas.PRODUCT_DIM,
    "order_fact": schemas.ORDER_FACT,
}
DIMENSIONS = ("customer_dim", "product_dim")


class Extract:
    """Reads an extract's tables using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed, converting empty strings to null to match how its CSV files are read."""
        df = self._read(FEED_TABLES[feed], feed.schema)
        return df.withColumns({field: empty_as_null(field) for field in feed.fields})

    @property
    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDING_LINES)

    @property
    def country_docs(self) -> DataFrame:
        return read_country_documents(self.spark, self._countries_path())

    @property
    def customer_dim(self) -> DataFrame:
        return self._read("customer_dim", schemas.CUSTOMER_DIM)

    @property
    def product_dim(self) -> DataFrame:
        return self._read("product_dim", schemas.PRODUCT_DIM)

    @property
    def order_fact(self) -> DataFrame:
        return self._read("order_fact", schemas.ORDER_FACT)

    def warehouse(
        self, feeds: Iterable[Feed] = (), gold: Iterable[str] = ()
    ) -> Warehouse:
        """Create a scratch warehouse with `feeds` landed in bronze and the stored `gold` tables."""
        layers = Layers.under(
            create_scratch_folder(self.spark, "warehouse").path,
            countries=self._countries_path(),
        )
        warehouse = Warehouse(self.spark, layers, quoted_line_breaks=True)
        for table in gold:
            warehouse.gold_table(table).adopt(self._paths(table), GOLD_TABLES[table])
        run_concurrently(
            self.spark,
            [partial(warehouse.bronze(feed).land, self.feed(feed)) for feed in feeds],
        )
        return warehouse

    def _paths(self, table: str) -> list[str]:
        return [f"{self.folder}/{table}.parquet"]

    def _countries_path(self) -> str:
        return f"{self.folder}/country_docs.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._paths(table))


class LiveExtract(Extract):
    """An extract backed by a snapshot of a warehouse's gold tables, with all of its bronze files as the feeds."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._source = Warehouse(spark, Layers.under(root))
        self._gold = self._source.gold_tables()

    def feed(self, feed: Feed) -> DataFrame:
        return self._source.bronze(feed).read()

    def _paths(self, table: str) -> list[str]:
        if table not in self._gold:
            return super()._paths(table)
        return [
            folder
            for month_folders in self._gold[table].folders.values()
            for folder in month_folders
        ]

    def _countries_path(self) -> str:
        return self._source.layers.countries


def open_extract(spark: SparkSession, folder: str) -> Extract:
    """Open the extract or warehouse in `folder`. This also applies the job defaults to the session."""
    apply_job_defaults(spark)
    is_warehouse = files.exists(spark, Layers.under(folder).gold)
    return LiveExtract(spark, folder) if is_warehouse else Extract(spark, folder)
