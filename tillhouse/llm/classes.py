"""Connected components of linked rows: union-find within a task, and component ids across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.operators.joins import lookup_join


class UnionFind:
    """Disjoint sets of a task's nodes, numbered from 0. `roots` maps each node to the smallest in its component."""

    def __init__(self, nodes: int):
        self.roots = np.arange(nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component(nodes_df: DataFrame, stars_df: DataFrame) -> DataFrame:
    """Add each `node`'s `component`: the root of its star graph, or the node itself if it has no parent."""
    joined_df = lookup_join(
        nodes_df,
        stars_df.select(col("high").alias("node"), col("low").alias("component")),
        "node",
        "left",
    )
    return joined_df.withColumn("component", coalesce("component", "node"))


def merge_stars(stars_df: DataFrame, root_stars_df: DataFrame) -> DataFrame:
    """Merge two sets of star graphs, where `root_stars_df` connects roots of `stars_df` or nodes outside it."""
    relabeled_df = with_component(
        stars_df.withColumnRenamed("low", "node"), root_stars_df
    )
    return relabeled_df.select("high", col("component").alias("low")).unionByName(
        root_stars_df
    )


def with_component_id(nodes_df: DataFrame, stars_df: DataFrame) -> DataFrame:
    """Add each `node`'s `component` and `component_id`, the minimum `least_id` in that component."""
    labeled_df = with_component(nodes_df, stars_df)
    return lookup_join(
        labeled_df,
        labeled_df.groupBy("component").agg(F.min("least_id").alias("component_id")),
        "component",
    )
