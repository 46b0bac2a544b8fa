"""Market basket and entity resolution queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import identities
from tillhouse.schemas import PRODUCT_FEED
from tillhouse.silver.products import get_distinct_descriptions
from tillhouse.sources.extract import open_extract


def stock_code_successors(spark: SparkSession, folder: str) -> DataFrame:
    """Map each stock code superseded by a higher code with the same description to its final successor.

    Returns one row per code in the feed. The silver load drops superseded codes when it deduplicates by description,
    and their orders can be retained under `final_code`.
    """
    return identities.resolve_code_successors(
        get_distinct_descriptions(open_extract(spark, folder).feed(PRODUCT_FEED))
    )


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stock codes linked by shared descriptions, directly or transitively through renames.

    Returns one row per code in the feed, with its cluster's highest code and size.
    """
    return identities.cluster_products(
        get_distinct_descriptions(open_extract(spark, folder).feed(PRODUCT_FEED))
    )


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids linked by shared invoice numbers, which likely belong to the same buyer.

    Returns one row per customer in the fact table, with its group's lowest id and size.
    """
    return identities.find_linked_accounts(open_extract(spark, folder).order_fact)


def similar_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate product descriptions that exact deduplication misses.

    Returns one row per pair whose word sets have a Jaccard similarity of at least 0.8, with no false negatives.
    """
    return identities.find_near_duplicates(
        get_distinct_descriptions(open_extract(spark, folder).feed(PRODUCT_FEED))
    )
