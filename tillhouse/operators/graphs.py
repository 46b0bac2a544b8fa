"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is checkpointed to the shared scratch directory, so losing an executor costs at most one iteration.
The convergence metric is collected during that write. No row holds more than a few hundred neighbours.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_measure,
)

LINKS_PER_ROW = 256


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow `target` pointers from each `node` to its root and count the `hops`. The graph must be acyclic.

    Uses pointer jumping, so a chain of length n takes O(log n) iterations.
    """
    paths = materialize(pointers.select("node", "target", lit(1).alias("hops")))
    checkpointer = IterationCheckpointer()
    changed = True
    while changed:
        next_hops = paths.drop("moved").toDF("target", "beyond", "further")
        updated_paths = lookup_join(paths, next_hops, "target", "left").select(
            "node",
            coalesce("beyond", "target").alias("target"),
            (col("hops") + coalesce("further", lit(0))).alias("hops"),
            isnotnull("beyond").alias("moved"),
        )
        paths, metrics = checkpointer.advance(updated_paths, moving=bool_or("moved"))
        changed = metrics["moving"]
    return paths.drop("moved")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the minimum node reachable through shared `link` values.

    Null links create no edges. Nodes that share a link are connected to its minimum node rather than pairwise.
    """
    members = materialize(memberships.select("node", "link").distinct())
    link_stats = members.groupBy("link").agg(
        F.min("node").alias("low"), count("*").alias("size")
    )
    edges = lookup_join(
        members,
        link_stats.filter(col("size") > 1),
        "link",
        where=col("node") != col("low"),
    )
    roots = contract_to_stars(
        edges.select(col("node").alias("high"), "low")
    ).withColumnRenamed("high", "node")
    nodes = members.select("node").distinct().join(roots, "node", "left")
    return nodes.select("node", coalesce("low", "node").alias("component"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `high` to `low` edges into a single edge from each node to the minimum node of its component.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even on long chains.
    """
    checkpointer = IterationCheckpointer()
    edges, metrics = checkpointer.advance(
        edges.select("high", "low").distinct(), moving=count("*")
    )
    while metrics["moving"]:
        edges, metrics = checkpointer.advance(
            _small_star(_large_star(edges)), moving=bool_or("moved")
        )
    return edges.select("high", "low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_not_min = col("low") != col("lowest")
    high = when(is_not_min, col("low")).otherwise(col("high"))
    rewired = lookup_join(edges, _min_neighbours(edges), "high").select(
        high.alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_not_min).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, given as (`node`, `partner`, `weight`) in both directions.

    Returns each node's degree (`partners`) and `score`, with a relative error of at most `tolerance`.
    An undirected graph has real eigenvalues, so Chebyshev acceleration applies: at the default damping, each
    iteration reduces the error by 44%, compared with as little as 15% for plain power iteration.
    """
    edges = materialize(links)
    degrees = edges.groupBy("node").agg(
        count("*").alias("partners"), F.sum("weight").alias("strength")
    )
    nodes, totals = materialize_and_measure(
        degrees, nodes=count("*"), strength=F.sum("strength")
    )
    if not totals["nodes"]:
        return nodes.select("node", "partners", lit(0.0).alias("score"))

    adjacency = materialize(_build_adjacency_lists(edges, nodes))
    score, previous, power_score, strength = map(
        col, ["score", "previous", "spread", "strength"]
    )
    teleport = (1 - damping) / totals["nodes"]
    min_flow = damping / totals["strength"]
    scores = nodes.withColumn("score", teleport + min_flow * strength).withColumn(
        "previous", score
    )
    checkpointer = IterationCheckpointer()
    for omega in _chebyshev_weights(damping):
        # A residual of at most e times this scale bounds each score's error by e * (score + exact score).
        residual_scale = teleport + (1 - damping) * max(min_flow, 0.0) * strength
        next_scores = (
            _with_inflow(scores.select(*nodes.columns, score, previous), adjacency)
            .withColumn("spread", teleport + damping * col("inflow"))
            .withColumn("residual", F.abs(power_score - score) / residual_scale)
            .withColumns(
                {
                    "score": previous + omega * (power_score - previous),
                    "previous": score,
                }
            )
        )
        scores, metrics = checkpointer.advance(
            next_scores, residual=F.max("residual"), flow=F.min(score / strength)
        )
        if metrics["residual"] <= tolerance / (2 + tolerance):
            break
        min_flow = metrics["flow"]
    return scores.select("node", "partners", power_score.alias("score"))


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Bucket each node's edges into a few `links` arrays, so iterations avoid shuffling and joining individual edges."""
    bucket = pmod(xxhash64("partner"), ceil(col("partners") / LINKS_PER_ROW))
    by_bucket = lookup_join(edges, nodes.select("node", "partners"), "node").groupBy(
        "node", bucket
    )
    return by_bucket.agg(
        collect_list(struct("partner", "weight")).alias("links")
    ).select("node", "links")


def _with_inflow(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add `inflow`, the total a node receives when every node distributes its score in proportion to edge weight."""
    outflows = lookup_join(
        adjacency,
        scores.select("node", (col("score") / col("strength")).alias("flow")),
        "node",
    )
    edge_flows = outflows.select("flow", inline("links"))
    inflows = (
        edge_flows.groupBy("partner")
        .agg(F.sum(col("flow") * col("weight")))
        .toDF("node", "inflow")
    )
    return scores.join(inflows, "node")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the weights that extrapolate from the scores two iterations back through the power iteration result."""
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega
