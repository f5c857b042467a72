"""Connected components over an edge list of integer ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.llm.frames import store
from linebook.operators.skew import salted_join

EDGES_PER_TASK = 500_000


def find_component_roots(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `links` is an edge list with two id columns. Each edge is directed from the larger id to the smaller one. Every
    iteration partitions the edges by node, contracts each partition into star graphs, and applies pointer jumping,
    which halves path lengths. Star edges are partitioned by leaf, so a giant component does not cause skew.
    """
    id_cols = links.columns
    edges = links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = store(edges.filter(F.col("node") != F.col("root")), "links")
    while True:
        partition_id = F.pmod(
            F.xxhash64("node"), F.lit(edges.count() // links_per_task + 1)
        )
        grouped_edges = edges.withColumn("part", partition_id).groupBy("part")
        stars = store(
            grouped_edges.applyInArrow(_contract_edges, "node long, root long"), "stars"
        )
        if _are_stars_disjoint(stars):
            return stars
        parents = store(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "onward"), "onward"
        )
        joined = salted_join(
            stars, parents, on=["root"], spread_by=["node"], how="left"
        )
        edges = store(
            joined.select(
                "node", F.coalesce("onward", "root").alias("root")
            ).distinct(),
            "links",
        )


def build_local_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into star graphs, with one edge from each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_leaf = roots != np.arange(len(ids))
    return ids[is_leaf], ids[roots[is_leaf]]


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, roots = build_local_stars(links["node"].to_numpy(), links["root"].to_numpy())
    return pa.table({"node": nodes, "root": roots})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    endpoints = stars.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "id", "is_outer"
        )
    )
    node_stats = endpoints.groupBy("id").agg(
        F.bool_or("is_outer").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter(F.col("has_root") & (F.col("links") > 1)).count() == 0
