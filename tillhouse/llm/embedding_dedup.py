"""Exact search for near-duplicate embeddings, using tiled comparisons along the principal axes.

Identical vectors are deduplicated first. Each label's distinct vectors are then partitioned into blocks along the
first axis, and a vector is replicated only to blocks close enough on that axis. A task compares two blocks and
returns a link count and one spanning forest edge per vector, so pairs are never materialized as rows and a skewed
label is spread over many tasks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.classes import UnionFind, with_component_id
from tillhouse.llm.cosine_tiles import Tile, rescale_vectors, unit
from tillhouse.llm.tasks import make_scalar_udf, ship_package
from tillhouse.operators.graphs import contract_to_stars
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

VECTORS_PER_BLOCK = 4096
BINS_PER_UNIT = 4096
GROUP = ("label", "dimensions")


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for each row of `embeddings_df`.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`s, in double
    precision, is at least `threshold`. Vectors of different lengths are never linked, nor are rows with a null label
    or a vector that is null, empty, zero, or has a null or non-finite element. Duplicate rows are linked to each
    other. `component_id` is the smallest id in the connected component (nulls last), and rows with that id are kept.
    """
    ship_package(embeddings_df.sparkSession)
    df = embeddings_df.select("vec_id", "label", "embedding")
    valid_df = df.filter(_is_valid_embedding())
    invalid_df = df.filter(~_is_valid_embedding())
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        count("*").alias("rows"), F.min("vec_id").alias("least_id")
    )
    nodes_df = materialize(
        distinct_df.withColumns(
            {"dimensions": size("embedding"), "node": monotonically_increasing_id()}
        )
    )

    axes = compute_principal_axes(nodes_df)
    compare_tile = partial(
        _compare_tile_vectors,
        embeddings_df.sparkSession.sparkContext.broadcast(axes),
        threshold,
    )
    tiles = _assign_tiles(nodes_df, axes[:, 0], threshold, block_vectors).groupBy(
        *GROUP, "low_block", "high_block"
    )
    matches_df = materialize(
        tiles.applyInArrow(
            lambda tile: compare_tile(tile), "node long, n_links long, low long"
        )
    )

    stars_df = contract_to_stars(
        matches_df.filter(col("node") != col("low")).withColumnRenamed("node", "high")
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = with_component_id(
        nodes_df.select("node", "least_id"), stars_df
    ).join(degrees_df, "node", "left")
    n_links = (coalesce("n_links", lit(0)) + col("rows") - 1).alias("n_links")
    lookup_df = nodes_df.join(components_df, "node").select(
        "label", "embedding", n_links, "component_id"
    )
    linked_df = lookup_join(valid_df, lookup_df, ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id"
    )
    result_df = linked_df.union(invalid_df.select("vec_id", lit(0), "vec_id"))
    return result_df.withColumn("kept", equal_null("vec_id", "component_id"))


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return coalesce(
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0),
        lit(False),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, ordered by descending eigenvalue.

    Only vectors of the most common length are used. They are normalized but not centred, since centring would change
    their cosines. Each task sums its own outer products, and only the total, a d x d matrix, is collected.
    """
    lengths_df = vectors_df.groupBy(size("embedding").alias("length")).count()
    most_common = lengths_df.orderBy(desc("count"), "length").first()
    if not most_common:
        return np.eye(1)
    length = most_common.length

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            unit_vectors = unit(rescale_vectors(_to_matrix(batch["embedding"])))
            total += unit_vectors.T @ unit_vectors
        flat_idx = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": flat_idx, "moment": total.ravel()[flat_idx]})

    same_length_df = vectors_df.select("embedding").filter(size("embedding") == length)
    sums = (
        same_length_df.mapInArrow(sum_outer_products, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros(length * length)
    moments[sums[0].to_numpy()] = sums[1].to_numpy()
    return np.linalg.eigh(moments.reshape(length, length)).eigenvectors[:, ::-1].copy()


def _assign_tiles(
    nodes_df: DataFrame, first_axis: np.ndarray, threshold: float, block_vectors: int
) -> DataFrame:
    """Replicate each vector to the tiles that pair its `block` with every block that may contain a match.

    The first axis is divided into a fixed number of bins (`slab`), whose cumulative counts give each bin's range of
    positions within the label. Distance along any axis is at most the Euclidean distance, which bounds the search
    radius around each bin.
    """

    def compute_bin(vector: list[float]) -> int:
        direction = unit(rescale_vectors(np.array([vector])))[0]
        return math.floor(
            BINS_PER_UNIT
            * (
                direction @ first_axis
                if len(vector) == len(first_axis)
                else direction[0]
            )
        )

    radius = math.ceil(BINS_PER_UNIT * math.sqrt(max(2 - 2 * threshold, 0))) + 1
    binned_df = materialize(
        nodes_df.withColumn(
            "slab",
            make_scalar_udf(nodes_df.sparkSession, compute_bin, "int")("embedding"),
        )
    )
    window = Window.partitionBy(*GROUP).orderBy("slab")

    def cumulative_count(offset: int) -> Column:
        return coalesce(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    bins_df = (
        binned_df.groupBy(*GROUP, "slab")
        .count()
        .withColumns(
            {
                "first_place": cumulative_count(-1),
                "first_partner": floor(cumulative_count(-radius - 1) / block_vectors),
                "last_partner": floor((cumulative_count(radius) - 1) / block_vectors),
            }
        )
    )
    position = col("first_place") + pmod(xxhash64("node"), col("count"))
    return (
        lookup_join(binned_df, bins_df, [*GROUP, "slab"])
        .withColumn("block", floor(position / block_vectors))
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*GROUP, "low_block", "high_block", "block", "node", "rows", "embedding")
    )


def _compare_tile_vectors(
    axes: Broadcast, threshold: float, tile: pa.Table
) -> pa.Table:
    """Return each linked node in a tile with its count of linked rows and the smallest node in its local component."""
    tile = tile.sort_by("block")
    nodes, row_counts, blocks = (
        tile[name].to_numpy() for name in ("node", "rows", "block")
    )
    left = range(blocks.searchsorted(tile["low_block"][0].as_py(), "right"))
    right = range(blocks.searchsorted(tile["high_block"][0].as_py()), len(tile))

    n_links = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left_idx, right_idx in Tile(
        _to_matrix(tile["embedding"].combine_chunks()), axes.value, threshold
    ).links(left, right):
        np.add.at(n_links, left_idx, row_counts[right_idx])
        np.add.at(n_links, right_idx, row_counts[left_idx])
        union_find.link(left_idx, right_idx)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, union_find.roots, nodes)
    return pa.table(
        {"node": nodes, "n_links": n_links, "low": min_nodes[union_find.roots]}
    ).filter(n_links > 0)
