"""Exact set similarity self-join using Jaccard similarity.

Small sets are joined on deletion signatures: hashes of a set with a few tokens removed. Only similar sets match,
so frequent tokens add no cost. Large sets would produce too many signatures, so they use prefix filtering on
their rarest tokens instead, as in Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairing import pairs_within

MAX_REMOVED_TOKENS = 2


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `tokens_a` < `tokens_b` with a `similarity` of at least `threshold`, which must be below 1.

    `sets` must have distinct rows of `tokens`, each a sorted array without duplicates. It is scanned several times.
    """
    # Up to this size, a set shares all but at most two of its tokens with any similar set.
    size_cutoff = ceil((MAX_REMOVED_TOKENS + 1) / (1 - threshold)) - 1
    size = F.size("tokens")
    small_pairs = _pairs_by_deletion_signature(
        sets.filter(size <= size_cutoff), threshold
    )
    large_pairs = _pairs_by_prefix_filter(
        sets.filter(size >= ceil((size_cutoff + 1) * threshold)), threshold, size_cutoff
    )
    overlap = F.size(array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - overlap
    candidates = small_pairs.unionByName(large_pairs).distinct()
    return candidates.filter(
        _meets_threshold(overlap, union_size, threshold)
    ).withColumn("similarity", overlap / union_size)


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _ordered_pair(left: str, right: str) -> list[Column]:
    return [
        least(left, right).alias("tokens_a"),
        greatest(left, right).alias("tokens_b"),
    ]


def _deletion_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row for each way to remove up to two tokens from a set within the threshold, with the count `removed`.

    The signature (`remainder`) is the XOR of the remaining tokens' hashes, so removing a token takes a single XOR.
    """
    size = F.size("tokens")
    position = col("place")
    removed = col("removed")
    set_hash = aggregate(
        "tokens",
        lit(0).cast("bigint"),
        lambda acc, token: acc.bitwiseXOR(xxhash64(token)),
    )
    signatures = sets.withColumns(
        {"remainder": set_hash, "removed": lit(0), "place": size + 1}
    )
    # Each pass removes either nothing (position 0) or one token that precedes the last removed token.
    can_remove = _meets_threshold(size - removed - 1, size, threshold) & (position > 0)
    positions = sequence(lit(0), when(can_remove, position - 1).otherwise(0))
    token_hash = when(position > 0, xxhash64(get("tokens", position - 1))).otherwise(0)
    for _ in range(MAX_REMOVED_TOKENS):
        signatures = signatures.withColumn("place", explode(positions)).withColumns(
            {
                "remainder": col("remainder").bitwiseXOR(token_hash),
                "removed": removed + (position > 0).cast("int"),
            }
        )
    return signatures.drop("place")


def _pairs_by_deletion_signature(sets: DataFrame, threshold: Fraction) -> DataFrame:
    size = F.size("tokens")
    signatures = _deletion_signatures(sets, threshold)
    # Include the other set's removed-token count in the join key so that dissimilar sets never match.
    remaining_size = size - col("removed")
    max_union_size = floor(
        remaining_size * threshold.denominator / threshold.numerator
    ).cast("int")
    other_removed_counts = sequence(
        lit(0), least(max_union_size - size, col("removed"))
    )
    probes = signatures.filter(col("removed") > 0).select(
        col("tokens").alias("seeker"),
        "remainder",
        explode(other_removed_counts).alias("removed"),
    )
    # Force a sort-merge join to avoid a broadcast: Spark's size estimate misses the fan-out of up to 100 signatures per set.
    matches = (
        probes.hint("merge")
        .join(signatures, ["remainder", "removed"])
        .filter(col("seeker") != col("tokens"))
    )
    return matches.select(*_ordered_pair("seeker", "tokens"))


def _pairs_by_prefix_filter(
    sets: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Return candidate pairs that include a large set. Similar sets must share a token in their rarest-first prefixes."""
    size = F.size("tokens")
    hashed = sets.withColumn("name", sha2(to_json("tokens"), 256))
    postings = hashed.select("name", explode("tokens").alias("token"))
    sorted_tokens = (
        lookup_join(postings, postings.groupBy("token").count(), "token")
        .groupBy("name")
        .agg(
            sort_array(collect_list(struct("count", "token"))).token.alias("by_rarity")
        )
    )
    max_missing = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")
    prefixes = hashed.join(sorted_tokens, "name").select(
        size.alias("size"),
        "name",
        explode(F.slice("by_rarity", 1, max_missing + 1)).alias("token"),
    )
    min_size = col("one.size")
    max_size = col("other.size")
    matches = pairs_within(prefixes, ["token"]).filter(
        (max_size > size_cutoff) & _meets_threshold(min_size, max_size, threshold)
    )
    pairs = lookup_join(
        matches.select("other.name", "one.name").toDF("seeker_name", "name").distinct(),
        hashed,
        "name",
    )
    return lookup_join(
        pairs, hashed.toDF("seeker", "seeker_name"), "seeker_name"
    ).select(*_ordered_pair("seeker", "tokens"))
