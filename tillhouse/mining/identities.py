"""Entity resolution for stock codes, product descriptions and customer accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    sort_array,
)

from tillhouse.functions.text import distinct_words
from tillhouse.operators.graphs import connected_components, resolve_roots
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.sources.scratch import materialize


def resolve_code_successors(descriptions: DataFrame) -> DataFrame:
    """Return each code's successor (the highest code sharing a description with it) and the final code in that chain."""
    owners = descriptions.groupBy("description").agg(F.max("stockcode").alias("owner"))
    by_code = lookup_join(descriptions, owners, "description").groupBy("stockcode")
    successors = materialize(
        by_code.agg(nullif(F.max("owner"), col("stockcode")).alias("successor"))
    )
    final_codes = resolve_roots(successors.dropna().toDF("node", "target")).toDF(
        "stockcode", "final_code", "hops"
    )
    resolved = successors.join(final_codes, "stockcode", "left")
    return resolved.withColumn(
        "final_code", coalesce("final_code", "stockcode")
    ).fillna({"hops": 0})


def cluster_products(descriptions: DataFrame) -> DataFrame:
    """Cluster stock codes connected by shared descriptions, labelling each cluster with its highest code."""
    members = connected_components(
        descriptions.select("stockcode", "description").toDF("node", "link")
    )
    clusters = members.groupBy("component").agg(
        F.max("node").alias("greatest"), count("*").alias("size")
    )
    return (
        lookup_join(members, clusters, "component")
        .drop("component")
        .toDF("stockcode", "cluster_code", "cluster_size")
    )


def find_linked_accounts(order_fact: DataFrame) -> DataFrame:
    """Group customers connected by shared invoice numbers, labelling each group with its lowest customer id."""
    members = connected_components(
        order_fact.select("customerid", "invoiceno").toDF("node", "link")
    )
    sizes = members.groupBy("component").count()
    return lookup_join(members, sizes, "component").toDF(
        "customerid", "group_id", "group_size"
    )


def find_near_duplicates(
    descriptions: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of descriptions whose word sets have a Jaccard similarity of at least `threshold`."""
    distinct = descriptions.select("description").distinct()
    texts = materialize(
        distinct.withColumn("tokens", sort_array(distinct_words("description")))
    )
    word_sets = texts.groupBy("tokens").count()
    identical_sets = word_sets.filter(col("count") > 1).select(
        col("tokens").alias("tokens_a"),
        col("tokens").alias("tokens_b"),
        lit(1.0).alias("similarity"),
    )
    similar = find_similar_sets(word_sets.select("tokens"), threshold).unionByName(
        identical_sets
    )
    pairs = lookup_join(
        lookup_join(similar, texts.toDF("a", "tokens_a"), "tokens_a"),
        texts.toDF("b", "tokens_b"),
        "tokens_b",
    )
    return pairs.filter(
        (col("tokens_a") != col("tokens_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("description_a"),
        greatest("a", "b").alias("description_b"),
        "similarity",
    )
