"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.scratch import ScratchSpace


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    The input is an edge list with two `bigint` columns. Root nodes get no row of their own. The
    large-star and small-star steps of Kiveris et al. 2014 alternate until convergence. Neither
    increases the edge count, and each is an aggregation plus a join, so a node's adjacency list is
    never collected in one place.
    """
    spark = pairs_df.sparkSession
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    scratch = ScratchSpace(spark, "links")
    edges_df = scratch.materialize(edges_df.filter("node != root").distinct())
    while True:
        with scratch:
            scratch = ScratchSpace(spark, "links")
            edges_df = scratch.materialize(_small_star(_large_star(edges_df)))
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes `0 .. num_nodes - 1` to the smallest node in their component, in memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return edges_df.join(min_neighbour_df, "root", "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    needs_relink = F.col("root") != F.col("lowest")
    relinked_df = edges_df.join(min_neighbour_df, "node").select(
        F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        (needs_relink | F.col("moved")).alias("moved"),
    )
    return relinked_df.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))
