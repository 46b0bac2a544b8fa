"""Warehouse layer paths and accessors for the tables in each layer."""

from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.schemas import Feed
from tillhouse.session import apply_job_defaults
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_csv, read_csv_by_headers
from tillhouse.sources.feed_folder import FeedFolder
from tillhouse.sources.published import Audit, PublishedTable, Schema

SILVER_SCHEMAS = {
    schemas.CUSTOMER_FEED: schemas.SILVER_CUSTOMERS,
    schemas.PRODUCT_FEED: schemas.SILVER_PRODUCTS,
    schemas.ORDER_FEED: schemas.SILVER_ORDERS,
}
ORDER_SORT_COLUMNS = ("invoiceno", "stockcode")


@dataclass(frozen=True)
class Layers:
    """The storage paths of a warehouse. `countries` is the saved response from the country service."""

    bronze: str
    silver: str
    gold: str
    results: str
    quarantine: str
    streams: str
    countries: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Layers":
        """Place each layer at `<root>/<layer name>`, unless its path is given in `overrides`."""
        folders = {layer.name: f"{root}/{layer.name}" for layer in fields(cls)}
        folders["countries"] = (
            f"{overrides.get('bronze', folders['bronze'])}/countries.json"
        )
        return cls(**(folders | overrides))


@dataclass(frozen=True)
class ValidationRules:
    """Stricter load rules, all disabled by default.

    `customer_id_pattern` is a regular expression that a customer id must match in full.
    `strict_products` considers only codes of the documented format with a valid price as candidates for a description.
    `drop_invoice_conflicts` quarantines orders whose invoice number has multiple customers in their batch.
    `stamp_changes_only` sets a customer's update date only when its country, code or region changes.
    `replace_same_day` lets a product's second change on the same day overwrite the first.
    `replace_orders` lets an order overwrite its stored row instead of adding to it.
    """

    customer_id_pattern: str | None = None
    strict_products: bool = False
    drop_invoice_conflicts: bool = False
    stamp_changes_only: bool = False
    replace_same_day: bool = False
    replace_orders: bool = False


@dataclass(frozen=True)
class Warehouse:
    """The Spark session, layer paths and settings passed to every job.

    `delivered` is the default delivery date for bronze files that have none.
    `quoted_line_breaks` allows multiline bronze records, at the cost of one task per file.
    `audit` validates every gold table between writing and publishing, and can reject the write.
    `batch_bytes` is the approximate batch size in which a stateful stream reads a backlog of order files.
    """

    spark: SparkSession
    layers: Layers
    rules: ValidationRules = ValidationRules()
    delivered: str | None = None
    quoted_line_breaks: bool = False
    audit: Audit | None = None
    batch_bytes: int | None = 32 << 30

    def __post_init__(self):
        apply_job_defaults(self.spark)

    def bronze(self, feed: Feed) -> FeedFolder:
        path = f"{self.layers.bronze}/{feed.name}"
        return FeedFolder(
            self.spark, path, feed, self.delivered, self.quoted_line_breaks
        )

    def silver_path(self, feed: Feed) -> str:
        return f"{self.layers.silver}/{feed.name}"

    def result_path(self, report: str) -> str:
        return f"{self.layers.results}/{report}"

    def read_silver(self, feed: Feed) -> DataFrame:
        """Read all of a feed's silver files, which must have exactly the declared columns."""
        return read_csv(self.spark, self.silver_path(feed), SILVER_SCHEMAS[feed])

    def silver_days(self, feed: Feed) -> list[str]:
        """List the delivery dates of a daily feed's silver partitions, in order."""
        return [
            name.partition("=")[2]
            for name in files.list_child_names(self.spark, self.silver_path(feed))
        ]

    def read_silver_days(self, feed: Feed, days: Collection[str]) -> DataFrame:
        """Read the given date partitions of a daily feed, including any extra columns in their headers."""
        folder = self.silver_path(feed)
        is_selected = col("name").rlike(f"^{feed.stamp}=({'|'.join(days)})/")
        selected_files = (
            files.list_data_files(self.spark, folder).filter(is_selected).collect()
            if days
            else []
        )
        return read_csv_by_headers(
            self.spark,
            folder,
            [file.name for file in selected_files],
            SILVER_SCHEMAS[feed],
        )

    def gold_table(
        self, name: str, empty_schema: Schema | None = None, **layout
    ) -> PublishedTable:
        path = f"{self.layers.gold}/{name}"
        return PublishedTable(
            self.spark, path, empty_schema, audit=self.audit, **layout
        )

    def customer_dim(self) -> PublishedTable:
        return self.gold_table("customer_dim", schemas.CUSTOMER_DIM)

    def product_dim(self) -> PublishedTable:
        return self.gold_table("product_dim", schemas.PRODUCT_DIM)

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Read the customer and product dimensions, which must both have been published."""
        return self.customer_dim().read_required(), self.product_dim().read_required()

    def order_fact(self) -> PublishedTable:
        """Return the fact table, partitioned by invoice month and sorted by invoice so merges skip most row groups."""
        return self.gold_table(
            "order_fact",
            schemas.ORDER_FACT,
            month_of="invoicedate",
            sort_by=ORDER_SORT_COLUMNS,
        )

    def gold_tables(self) -> dict[str, PublishedTable]:
        return {
            table.name: table
            for table in (self.customer_dim(), self.product_dim(), self.order_fact())
        }

    def create_views(self) -> None:
        """Register the current snapshot of each gold table as a temp view with the same name."""
        for name, table in self.gold_tables().items():
            table.read().createOrReplaceTempView(name)

    def silver_table(
        self, name: str, empty_schema: Schema | None = None, **layout
    ) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.layers.silver}/{name}", empty_schema, **layout
        )

    def quarantine_table(
        self, name: str, empty_schema: Schema | None = None
    ) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.layers.quarantine}/{name}", empty_schema
        )

    def result_table(
        self, name: str, empty_schema: Schema | None = None, **layout
    ) -> PublishedTable:
        return PublishedTable(
            self.spark, self.result_path(name), empty_schema, **layout
        )
