"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Candidate pairs are generated only within tasks, in tiles of bounded size. Tasks emit only the edges that merge two
connected components:

1. Documents with identical words collapse into one node, and nodes that match on a signature band share a bucket.
2. Each node is compared with the minimum node (the hub) of each of its buckets. This connects most duplicate
   clusters in linear time, regardless of their size.
3. If a bucket still spans several components, nodes outside the largest one are compared with all the others.

Each tile is first filtered on signatures alone. Texts are then joined only for nodes that still have a candidate pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    equal_null,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.classes import (
    UnionFind,
    merge_stars,
    with_component,
    with_component_id,
)
from tillhouse.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    with_struct_fields,
    join_as_struct,
)
from tillhouse.llm.signatures import (
    SIGNATURE_DTYPE,
    SKETCH_SCHEMA,
    ShingleSets,
    SimilarityConfig,
    filter_candidate_pairs,
    sketch,
)
from tillhouse.llm.tasks import per_group, make_batch_udf
from tillhouse.operators.graphs import contract_to_stars
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# A tile is a pair of blocks. A block holds roughly this many nodes or shingles, whichever limit is reached first.
NODES_PER_BLOCK = 1000
SHINGLES_PER_BLOCK = 250_000

TILE_KEY = ("group", "low_block", "high_block")
TILE_ENTRY_SCHEMA = (
    "group long, low_block long, high_block long, block long, band int, "
    "node long, component long, n_shingles long, signature binary"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs`.

    Words are compared with A-Z lowercased. A text shorter than the shingle size forms a single shingle; a null or
    blank text has no shingles and matches nothing. A component is identified by its smallest id, and rows with that
    id are kept. Rows that share an id are each compared by their own text, and null ids sort last.
    """
    return _classify(docs, similarity, block_nodes).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per component, choosing one with the smallest id. All columns are preserved.

    Rows with no words are always kept. Other rows with the same id and text are deduplicated to a single row.
    """
    classified = _classify(docs, similarity, block_nodes).filter(col("n_shingles") > 0)
    versions = materialize(
        classified.groupBy("component", "kept", *DOCUMENT_KEY).agg(
            count("*").alias("rows")
        )
    )
    canonical_hashes = (
        versions.filter("kept")
        .groupBy("component")
        .agg(F.min("text_hash").alias("winner"))
    )
    is_canonical = col("kept") & (col("text_hash") == col("winner"))
    duplicates = lookup_join(versions, canonical_hashes, "component").filter(
        ~is_canonical | (col("rows") > 1)
    )
    duplicates = materialize(
        duplicates.select(*DOCUMENT_KEY, is_canonical.alias("one_stays"))
    )

    joined, match_col = join_as_struct(docs, duplicates, document_key(), "left")
    unique_docs = joined.filter(isnull(match_col)).drop(match_col)
    if duplicates.filter("one_stays").isEmpty():
        return unique_docs
    canonical_copies = joined.filter(col(match_col)["one_stays"]).drop(match_col)
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _classify(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    sketched = with_struct_fields(
        texts,
        make_batch_udf(docs.sparkSession, partial(sketch, similarity), SKETCH_SCHEMA)(
            "text"
        ),
    )
    sketches = materialize(
        sketched.drop("text").withColumn("node", monotonically_increasing_id())
    )
    non_blank = sketches.filter(col("n_shingles") > 0)
    nodes = materialize(
        non_blank.groupBy("digest").agg(
            F.min("node").alias("node"), F.min("doc_id").alias("least_id")
        )
    )

    members = materialize(
        _bucket_members(non_blank.join(nodes, "node", "left_semi"), similarity)
    )
    candidate_nodes = members.select(
        explode(array("node", "hub")).alias("node")
    ).distinct()
    candidates = materialize(
        _with_texts(sketches.join(candidate_nodes, "node", "left_semi"), texts)
    )
    find_group_edges = partial(
        _find_edges,
        candidates=candidates,
        similarity=similarity,
        block_nodes=block_nodes,
    )

    stars = contract_to_stars(find_group_edges(_build_hub_groups(members)))
    merged_centers = contract_to_stars(
        find_group_edges(_find_unresolved_buckets(members, stars))
    )

    components = with_component_id(nodes, merge_stars(stars, merged_centers)).select(
        "digest", "component_id", "component"
    )
    blank = sketches.filter(col("n_shingles") == 0).withColumn(
        "component_id", col("doc_id")
    )
    classified = lookup_join(non_blank, components, "digest").unionByName(
        blank, allowMissingColumns=True
    )
    return classified.withColumn("kept", equal_null("doc_id", "component_id"))


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per `band`, `bucket` and `node`. A bucket's minimum node appears only in the `hub` column."""
    band_bytes = similarity.band_values * SIGNATURE_DTYPE.itemsize
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    band_slice = substring("signature", col("band") * band_bytes + 1, band_bytes)
    entries = bands.select(
        "node", "n_shingles", "band", xxhash64("band", band_slice).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    shared_buckets = buckets.filter(col("nodes") > 1).drop("nodes")
    return lookup_join(
        entries, shared_buckets, "bucket", where=col("node") != col("hub")
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    joined = lookup_join(texts, nodes, DOCUMENT_KEY, match_nulls=True)
    return joined.select("node", "n_shingles", "signature", "text").dropDuplicates(
        ["node"]
    )


def _build_hub_groups(members: DataFrame) -> DataFrame:
    """Group each hub with all nodes in its buckets, and flag the hub as the query node (`asks`)."""
    exploded = members.withColumn(
        "node", explode(array("node", "hub"))
    ).withColumnRenamed("hub", "group")
    entries = exploded.groupBy("group", "node").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return entries.withColumns(
        {"band": lit(0), "component": col("node"), "asks": col("node") == col("group")}
    )


def _find_unresolved_buckets(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Return buckets that span several components, flagging nodes outside the largest as query nodes (`asks`)."""
    labeled = materialize(
        with_component(members.drop("hub").withColumnRenamed("bucket", "group"), stars)
    )
    component_sizes = labeled.groupBy("group", "component").agg(
        count("*").alias("nodes")
    )
    buckets = component_sizes.groupBy("group").agg(
        max_by("component", "nodes").alias("largest"), count("*").alias("parts")
    )
    unresolved = lookup_join(
        labeled, materialize(buckets.filter(col("parts") > 1)), "group"
    )
    return unresolved.select(
        *labeled.columns, (col("component") != col("largest")).alias("asks")
    )


def _find_edges(
    groups: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return component edges that span all similar pairs in a group involving at least one query node (`asks`)."""
    tiles = lookup_join(
        _assign_tiles(groups, block_nodes), candidates.drop("text"), "node"
    )
    candidate_entries = per_group(
        tiles,
        TILE_KEY,
        partial(_filter_candidate_entries, similarity),
        TILE_ENTRY_SCHEMA,
    )
    with_texts = lookup_join(
        candidate_entries, candidates.select("node", "text"), "node"
    )
    return per_group(
        with_texts, TILE_KEY, partial(_verify_edges, similarity), "high long, low long"
    )


def _assign_tiles(entries: DataFrame, block_nodes: int) -> DataFrame:
    """Hash each group's query and non-query nodes into separate blocks, replicated to tiles with a query block."""
    is_query = col("asks")
    n_query_blocks = col("asking_blocks")
    n_other_blocks = col("other_blocks")
    weight = greatest(
        least("n_shingles", lit(SHINGLES_PER_BLOCK)),
        lit(SHINGLES_PER_BLOCK // block_nodes),
    )
    block_counts = entries.groupBy("group").agg(
        ceil(F.sum(when(is_query, weight)) / SHINGLES_PER_BLOCK).alias("asking_blocks"),
        ceil(F.sum(when(~is_query, weight)) / SHINGLES_PER_BLOCK).alias("other_blocks"),
    )
    block = when(is_query, pmod(xxhash64("node"), n_query_blocks)).otherwise(
        n_query_blocks + pmod(xxhash64("node"), n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_query, n_query_blocks + n_other_blocks).otherwise(n_query_blocks) - 1,
    )
    replicated = (
        lookup_join(entries, block_counts, "group")
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
    )
    tile_coords = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_coords).select(
        *TILE_KEY, "block", "band", "node", "component"
    )


def _find_candidate_pairs(similarity: SimilarityConfig, tile: list[dict]) -> np.ndarray:
    """Return index pairs of tile entries that are in different components and pass the size and signature filters."""
    block, component, size = np.array(
        [[e["block"], e["component"], e["n_shingles"]] for e in tile]
    ).T
    low = tile[0]["low_block"]
    high = tile[0]["high_block"]
    left = np.flatnonzero(block == low)[:, None]
    right = np.flatnonzero(block == high)
    is_candidate = (component[left] != component[right]) & (
        (left < right) | (low != high)
    )
    is_candidate &= 100 * size[left] >= similarity.percent * size[right]
    is_candidate &= 100 * size[right] >= similarity.percent * size[left]
    rows, columns = is_candidate.nonzero()
    signatures = np.frombuffer(
        b"".join(e["signature"] for e in tile), SIGNATURE_DTYPE
    ).reshape(len(tile), -1)
    band = min(entry["band"] for entry in tile)
    return filter_candidate_pairs(
        similarity, signatures, np.column_stack([left[rows, 0], right[columns]]), band
    )


def _filter_candidate_entries(
    similarity: SimilarityConfig, tile: list[dict]
) -> list[dict]:
    return (
        [tile[idx] for idx in np.unique(_find_candidate_pairs(similarity, tile))]
        if len(tile) > 1
        else []
    )


def _verify_edges(similarity: SimilarityConfig, tile: list[dict]) -> Iterator[dict]:
    """Verify candidate pairs against their full shingle sets, skipping pairs that are already connected."""
    pairs = _find_candidate_pairs(similarity, tile)
    shingle_sets = ShingleSets(similarity, [entry["text"] for entry in tile])
    components, component_idx = np.unique(
        [entry["component"] for entry in tile], return_inverse=True
    )
    union_find = UnionFind(len(components))
    queries, offsets = np.unique(pairs[:, 0], return_index=True)
    for query, neighbors in zip(queries, np.split(pairs[:, 1], offsets[1:])):
        unconnected = neighbors[
            union_find.roots[component_idx[neighbors]]
            != union_find.roots[component_idx[query]]
        ]
        if len(unconnected):
            matched = component_idx[shingle_sets.similar(query, unconnected)]
            union_find.link(np.full_like(matched, component_idx[query]), matched)
    for high, low in zip(
        components.tolist(), components[union_find.roots].tolist(), strict=True
    ):
        if high != low:
            yield {"high": high, "low": low}
