"""Find near-duplicate vectors by collision counting on sorted projections; see `linebook.llm.collisions`.

Spark partitions the vectors into cells, and cells into blocks of bounded size. Each task counts collisions between two
blocks, verifies the candidates, and returns only per-vector link counts and a spanning forest, never all the pairs.

Large duplicate groups are collapsed first. Identical vectors are deduplicated into one weighted vector. Vectors within
half the threshold angle of a hotspot are all linked to each other by the triangle inequality, so such a *clique* is
counted as a whole and its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebook.llm.arrays import to_list_array
from linebook.llm.collisions import SearchPlan, l2_normalize
from linebook.llm.components import build_local_stars, find_component_roots
from linebook.llm.frames import Batches, store, task_count
from linebook.operators.skew import salted_join

THRESHOLD = 0.95
RECALL = 0.995
CELL_SIZE = 256
BLOCK_SIZE = 1024

# Number of vectors collected to size the cells and detect hotspots. Recall does not depend on the sample.
_SAMPLE_SIZE = 1024
_MIN_HOTSPOT_SAMPLES = 8
_NO_CLIQUE = -1

_CELL_KEY = ["dimensions", "layout", "cell"]


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning only `vec_id`, `n_links`, `component_id` and `kept` for each.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. There are no false positives,
    and a pair exactly at the threshold is found with probability `recall`. `n_links` counts the other directly linked
    rows, `component_id` is the smallest id in the connected component, and `kept` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other, and rows with the same id are one node. A row with a null
    id has no links, has a null component and is kept.
    """
    if not 1 <= block_size <= 16_384:
        raise ValueError("a block holds between 1 and 16,384 vectors")
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = F.coalesce(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding")),
        F.lit(False),
    )
    fingerprint = F.when(
        is_valid, F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2)))
    )
    df = df.withColumn("identity", fingerprint)
    deduped = df.filter(is_valid).groupBy("identity", "embedding")
    deduped = store(
        deduped.agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")),
        "distinct-vectors",
    )

    num_vectors = deduped.count()
    sample = _sample_unit_vectors(deduped, num_vectors)
    cosines = np.concatenate(
        [[], *((unit_vectors @ unit_vectors.T).ravel() for unit_vectors in sample)]
    )
    plan = SearchPlan.calibrated(num_vectors, threshold, recall, cell_size, cosines)
    assign_cells = partial(_place, plan=plan, spots=_find_hotspots(sample, threshold))
    schema = deduped.schema.toDDL() + ", dimensions int, clique long, cells array<long>"
    points = deduped.mapInArrow(assign_cells, schema).withColumn(
        "point", F.monotonically_increasing_id()
    )
    points = store(points, "placed-vectors")
    block_links = store(_search_neighbours(points, plan, block_size), "vector-links")

    link_counts = store(_count_links(points, block_links), "link-counts")
    members = salted_join(
        df.select("vec_id", "identity"), link_counts, ["identity"], ["vec_id"], "left"
    )
    members = store(
        members.withColumn("node", F.coalesce("leader", "vec_id")), "members"
    )
    edges = block_links.select("node", "root").union(members.select("vec_id", "node"))
    with_roots = salted_join(
        members,
        find_component_roots(edges.dropna().distinct()),
        ["node"],
        ["vec_id"],
        "left",
    )
    component = F.coalesce("root", "node")
    return with_roots.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite, nonzero and null-free. Spark sorts NaN above infinity, so min and max suffice."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by embedding dimension and yield each group with its unit vectors."""
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    for length in np.unique(lengths):
        group = batch.filter(lengths == length)
        yield group, l2_normalize(
            group["embedding"].flatten().to_numpy().reshape(-1, length)
        )


def _clique_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, with a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _sample_unit_vectors(
    distinct_vectors: DataFrame, num_vectors: int
) -> list[np.ndarray]:
    """Sample at most `_SAMPLE_SIZE` unit vectors in total, returning one matrix per embedding dimension."""
    candidates = distinct_vectors.filter(
        F.pmod(F.xxhash64("identity"), F.lit(max(num_vectors, 1))) < _SAMPLE_SIZE
    )
    sample = (
        candidates.orderBy("identity").limit(_SAMPLE_SIZE).select("embedding").toArrow()
    )
    return [
        vectors
        for batch in sample.combine_chunks().to_batches()
        for _, vectors in _group_by_dimension(batch)
    ]


def _find_hotspots(sample: list[np.ndarray], threshold: float) -> dict[int, np.ndarray]:
    """Return the centroids of clusters with about 1% or more of all vectors, keyed by embedding dimension."""
    hotspots = {}
    for unit_vectors in sample:
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        centroids = []
        while (
            in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_HOTSPOT_SAMPLES:
            centroids.append(unit_vectors[in_cluster].mean(axis=0))
            adjacency[in_cluster] = adjacency[:, in_cluster] = False
        if centroids:
            hotspots[unit_vectors.shape[1]] = l2_normalize(np.array(centroids))
    return hotspots


def _place(batches: Batches, plan: SearchPlan, spots: dict[int, np.ndarray]) -> Batches:
    """Add each vector's `dimensions`, `clique` and `cells`, given the hotspot centroids in `spots`."""
    for batch in batches:
        for group, unit_vectors in _group_by_dimension(batch):
            num_vectors, dimensions = unit_vectors.shape
            cliques = np.full(num_vectors, _NO_CLIQUE)
            if dimensions in spots:
                cosines = unit_vectors @ spots[dimensions].T
                is_member = cosines.max(axis=1) >= _clique_cosine(plan.threshold)
                cliques[is_member] = (dimensions << 32) + cosines.argmax(axis=1)[
                    is_member
                ]
            new_columns = {
                "dimensions": np.full(num_vectors, dimensions, np.int32),
                "clique": cliques,
                "cells": to_list_array(
                    np.arange(num_vectors + 1) * plan.layouts,
                    plan.cells(unit_vectors).ravel(),
                ),
            }
            yield pa.record_batch(
                dict(zip(group.column_names, group.columns)) | new_columns
            )


def _search_neighbours(
    points: DataFrame, plan: SearchPlan, block_size: int
) -> DataFrame:
    """Return the linked row count (`links`) and local component `root` for each `point` and block pair."""
    cell_points = points.select(
        "*", F.posexplode("cells").alias("layout", "cell")
    ).drop("identity")
    # Number the blocks in each cell consecutively, keeping each clique's blocks contiguous.
    block_counts = cell_points.groupBy(*_CELL_KEY, "clique").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    first_block = F.sum("blocks").over(cell_window.orderBy("clique")) - F.col("blocks")
    block_ranges = block_counts.withColumns(
        {"first": first_block, "cell_blocks": F.sum("blocks").over(cell_window)}
    )
    multi_block_cells = store(
        block_ranges.filter(F.col("cell_blocks") > 1), "crowded-cells"
    )

    assigned = salted_join(
        cell_points, multi_block_cells, [*_CELL_KEY, "clique"], ["point"], "left"
    )
    assigned = assigned.fillna({"first": 0, "blocks": 1, "cell_blocks": 1})
    assigned = assigned.withColumn(
        "block", F.col("first") + F.pmod(F.xxhash64("point"), "blocks")
    )
    num_skipped = F.when(F.col("clique") == _NO_CLIQUE, 0).otherwise(F.col("blocks"))
    num_pairs = F.col("cell_blocks") - num_skipped
    paired = assigned.filter(num_pairs > 0).withColumn(
        "nth", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    )
    other_block = F.col("nth") + F.when(
        F.col("nth") >= F.col("first"), num_skipped
    ).otherwise(0)
    paired = paired.withColumns(
        {"low": F.least("block", other_block), "high": F.greatest("block", other_block)}
    )

    pair_key = [*_CELL_KEY, "low", "high"]
    groups = paired.select(
        *pair_key, "block", "point", "node", "weight", "cells", "embedding"
    )
    groups = groups.repartition(task_count(points), *pair_key).groupBy(*pair_key)
    return groups.applyInArrow(
        lambda table: _compare_blocks(table, plan),
        "point long, links long, node long, root long",
    )


def _compare_blocks(table: pa.Table, plan: SearchPlan) -> pa.Table:
    """Find links between two blocks, or within one. A pair counts only in the first layout where it shares a cell."""
    layout, low, high = (table[name][0].as_py() for name in ("layout", "low", "high"))
    blocks, points, nodes, weights = (
        table[name].to_numpy() for name in ("block", "point", "node", "weight")
    )
    vectors, cells = (
        table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for name in ("embedding", "cells")
    )
    unit_vectors = l2_normalize(vectors)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    pair_mask = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    left_matches, right_matches = np.nonzero(
        plan.are_linked(unit_vectors[left], unit_vectors[right], pair_mask)
    )
    left = left[left_matches]
    right = right[right_matches]
    for earlier_cells in cells.T[:layout]:
        is_new = earlier_cells[left] != earlier_cells[right]
        left, right = left[is_new], right[is_new]

    link_counts = np.bincount(left, weights[right], len(table)) + np.bincount(
        right, weights[left], len(table)
    )
    roots = np.arange(len(table))
    children, parents = build_local_stars(left, right)
    roots[children] = parents
    result = pa.table(
        {
            "point": points,
            "links": link_counts.astype(np.int64),
            "node": nodes,
            "root": nodes[roots],
        }
    )
    return result.filter(link_counts > 0)


def _count_links(points: DataFrame, block_links: DataFrame) -> DataFrame:
    """Return `n_links` and `leader` (the smallest id among its duplicates and clique) for each vector `identity`."""
    by_clique = points.filter(F.col("clique") != _NO_CLIQUE).groupBy("clique")
    # Safe to broadcast: each clique requires several sample vectors of its own, so there are few cliques.
    cliques = F.broadcast(
        by_clique.agg(
            F.min("node").alias("clique_node"), F.sum("weight").alias("clique_weight")
        )
    )
    external_links = block_links.groupBy("point").agg(F.sum("links").alias("links"))
    joined = points.join(cliques, "clique", "left").join(
        external_links, "point", "left"
    )
    n_links = F.coalesce("clique_weight", "weight") - 1 + F.coalesce("links", F.lit(0))
    return joined.select(
        "identity",
        F.coalesce("clique_node", "node").alias("leader"),
        n_links.alias("n_links"),
    )
