"""Schemas for the source feeds and the silver and gold tables."""

from dataclasses import dataclass
from datetime import date

# Sentinel end date for an open (current) version.
OPEN_END_DATE = date(2099, 12, 31)

PRICE_TYPE = "decimal(10,3)"

COUNTRY_DOCS = "doc string"
COUNTRIES = "country string, country_code string, region string"
LANDING_LINES = "file_name string, line_no bigint, feed string, line_text string"

SILVER_CUSTOMERS = f"delivery_date date, customerid string, {COUNTRIES}"
SILVER_PRODUCTS = (
    f"delivery_date date, stockcode string, description string, unitprice {PRICE_TYPE}, "
    "product_code string, product_category string"
)
SILVER_ORDERS = "invoiceno string, stockcode string, quantity bigint, invoicedate string, customerid string"

CUSTOMER_DIM = (
    f"customerid string, {COUNTRIES}, record_insert_date date, record_update_date date"
)
# Base columns of the product history. Loads evolve the schema as new columns arrive from silver.
PRODUCT_DIM = f"stockcode string, description string, unitprice {PRICE_TYPE}, eff_start_date date, eff_end_date date"
ORDER_FACT = "invoiceno string, stockcode string, customerid string, quantity bigint, invoicedate timestamp_ntz"
ORDER_KEY = ("invoiceno", "stockcode", "customerid")


@dataclass(frozen=True)
class Feed:
    """A CSV source feed, defined by its string fields and its delivery date or timestamp column (`stamp`)."""

    name: str
    fields: tuple[str, ...]
    stamp: str
    stamp_type: str

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{field} string" for field in self.fields)

    @property
    def schema(self) -> str:
        return f"{self.text_schema}, {self.stamp} {self.stamp_type}"


CUSTOMER_FEED = Feed("customer", ("customerid", "country"), "delivery_date", "date")
PRODUCT_FEED = Feed(
    "products", ("stockcode", "description", "unitprice"), "delivery_date", "date"
)
ORDER_FEED = Feed(
    "orders",
    ("invoiceno", "stockcode", "quantity", "invoicedate", "customerid"),
    "delivered_at",
    "timestamp_ntz",
)
FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED)
