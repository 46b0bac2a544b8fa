"""Derive product codes, and categories based on the words their descriptions have in common."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.functions.products import product_code
from tillhouse.functions.text import distinct_words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def with_product_code(products: DataFrame) -> DataFrame:
    """Add `product_code` and materialize the result, because `find_common_words` scans it several times."""
    return materialize(products.withColumn("product_code", product_code("stockcode")))


def find_common_words(products: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find each `word` shared by all descriptions in a group, with its position (`place`) in the one that sorts first.

    A word is common if its count equals the group's row count, which avoids collecting any group.
    """
    groups = products.groupBy(*group_keys).agg(
        count("*").alias("count"), F.min("description").alias("text")
    )
    candidate_words = groups.select(
        *group_keys, "count", posexplode(distinct_words("text")).alias("place", "word")
    )
    words = products.select(
        *group_keys, explode(distinct_words("description")).alias("word")
    )
    word_counts = words.groupBy(*group_keys, "word").count()
    return word_counts.join(candidate_words, [*group_keys, "word", "count"]).select(
        *group_keys, "word", "place"
    )


def categorize(products: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `product_code` and `product_category` (the code's common words, falling back to the row's description)."""
    group_keys = [*within, "product_code"]
    with_codes = with_product_code(products)
    sorted_words = sort_array(collect_list(struct("place", "word")))
    categories = (
        find_common_words(with_codes, group_keys)
        .groupBy(*group_keys)
        .agg(array_join(sorted_words.word, " ").alias("common"))
    )
    categorized = lookup_join(with_codes, categories, group_keys, "left")
    return categorized.withColumn(
        "product_category", coalesce("common", "description")
    ).drop("common")
