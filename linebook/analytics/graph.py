"""Iterative graph algorithms over distinct edges (`src`, `dst`).

Each iteration is a join and an aggregation. High-degree nodes are salted in joins and pre-aggregated before shuffles.
Intermediate state is checkpointed to shared storage, which keeps query plans short and limits recomputation after
an executor failure to the step in progress.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linebook.functions.cells import total
from linebook.operators.skew import HotKeys, salted_join
from linebook.workspace import ScratchDataset, materialize

_CHECKPOINT_INTERVAL = 5
_CONTRACTION_RADIUS = 3

# Phone numbers are never empty, so this sentinel cannot collide with a real node.
_MERGED_SOURCE_NODE = ""


class Adjacency:
    """Edges partitioned by `src` once, so that each iteration shuffles only node values and messages."""

    def __init__(self, materialized_edges: DataFrame):
        self._hubs = HotKeys(materialized_edges, ["src"])
        join_keys = self._hubs.salted_on
        salted = self._hubs.salt(materialized_edges, spread_by=["dst"])
        self._links = salted.repartition(
            max(2, self._hubs.sample.tasks), *join_keys
        ).sortWithinPartitions(*join_keys)

    def __enter__(self) -> "Adjacency":
        self._links.persist()
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Send each node's values along its outgoing edges. In the result, `number` is the destination node."""
        replicated = self._hubs.repeat(node_values.withColumnRenamed("number", "src"))
        return self._links.join(replicated, self._hubs.salted_on).withColumnRenamed(
            "dst", "number"
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` and in-degree (`callers`) of each `number`.

    Scores start uniform and sum to 1. Dangling nodes (no outgoing edges) distribute their score across all nodes.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges, "links")
    nodes = materialize(_compute_degrees(edges), "numbers")
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transition_weights(edges, nodes), "shares")

    # Each score is the uniform `base_score` plus the damped sum of incoming contributions (`received`).
    base_score = 1 / num_nodes
    contracted = materialize(_contract_transition_graph(transitions), "core-shares")
    scores = (
        contracted.select(F.col("src").alias("number"))
        .distinct()
        .withColumn("score", F.lit(base_score))
    )
    with Adjacency(contracted) as adjacency:
        for iteration in range(1, iterations + 1):
            messages = (
                adjacency.send(scores)
                if iteration < iterations
                else _send_messages(transitions, scores)
            )
            contributions = messages.groupBy("number").agg(
                F.sum(F.col("score") * F.col("share")).alias("received")
            )
            observation = Observation()
            received = materialize(
                contributions.observe(observation, total("received").alias("total")),
                "scores",
            )
            base_score = (1 - damping * observation.get["total"]) / num_nodes
            scores = received.select(
                "number", (base_score + damping * F.col("received")).alias("score")
            )
    return (
        nodes.join(scores, "number", "left")
        .fillna({"score": base_score})
        .select("number", "score", "callers")
    )


def _send_messages(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    messages = salted_join(
        edges,
        node_values.withColumnRenamed("number", "src"),
        on=["src"],
        spread_by=["dst"],
    )
    return messages.withColumnRenamed("dst", "number")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.stack(F.lit(2), "src", F.lit(True), "dst", F.lit(False)).alias(
            "number", "leaves"
        )
    )
    is_src = F.col("leaves")
    return endpoints.groupBy("number").agg(
        F.count_if(is_src).alias("callees"), F.count_if(~is_src).alias("callers")
    )


def _build_transition_weights(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Weight each edge by the fraction of its source's score that it transfers (`share`).

    Nodes with no incoming edges all have the same score, so they are merged into one sentinel node. A zero-weight
    self-loop keeps the sentinel in the score table across iterations.
    """
    src_nodes = degrees.filter(F.col("callees") > 0).withColumnRenamed("number", "src")
    transitions = (
        salted_join(edges, src_nodes, on=["src"], spread_by=["dst"])
        .groupBy(
            F.when(F.col("callers") > 0, F.col("src"))
            .otherwise(_MERGED_SOURCE_NODE)
            .alias("src"),
            "dst",
        )
        .agg(F.sum(1 / F.col("callees")).alias("share"))
    )
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(_MERGED_SOURCE_NODE), F.lit(_MERGED_SOURCE_NODE), F.lit(0)
    )
    return transitions.union(self_loop)


def _contract_transition_graph(transitions: DataFrame) -> DataFrame:
    """Build a much smaller graph for use in all iterations except the last.

    Until then, only the total score of dangling nodes matters, so they are merged into a single null `dst`.
    """
    src_nodes = transitions.select(
        F.col("src").alias("dst"), F.col("src").alias("sender")
    ).distinct()
    return (
        salted_join(transitions, src_nodes, on=["dst"], spread_by=["src"], how="left")
        .groupBy("src", F.col("sender").alias("dst"))
        .agg(F.sum("share").alias("share"))
    )


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run synchronous label propagation on an undirected graph and return the `label` of each `number`.

    Each node starts with its own number as its label. In each iteration it adopts the most frequent label among
    itself and its neighbours, with ties broken by the smallest label.
    """
    edges = materialize(edges, "links")
    nodes = edges.select("src").distinct()
    labels = nodes.select(F.col("src").alias("number"), F.col("src").alias("label"))
    with Adjacency(
        materialize(edges.union(nodes.select("src", "src")), "voting-links")
    ) as adjacency:
        for iteration in range(1, iterations + 1):
            votes = adjacency.send(labels).groupBy("number", "label").count()
            labels = votes.groupBy("number").agg(
                F.min(F.struct(-F.col("count"), "label"))["label"].alias("label")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                labels = materialize(labels, "labels")
    return labels


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find every `number` reachable from `origins` in an undirected graph by breadth-first search, with no depth limit.

    `hops` is the shortest distance, and `via` is the smallest predecessor on a shortest path.
    """
    start_nodes = origins.select(
        "number", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
    )
    levels = ScratchDataset(edges.sparkSession, "levels")
    previous = frontier = levels.add(start_nodes)
    with Adjacency(materialize(edges, "links")) as adjacency:
        while not frontier.isEmpty():
            messages = adjacency.send(
                frontier.select("number", (F.col("hops") + 1).alias("hops"))
            )
            neighbours = messages.groupBy("number", "hops").agg(
                F.min("src").alias("via")
            )
            # Any visited neighbour is in the current or previous frontier, so the anti-join needs only those two.
            previous, frontier = frontier, levels.add(
                neighbours.join(frontier.union(previous), "number", "left_anti")
            )
    return levels.read_all()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `number` in an undirected graph a `label` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is mapped to the nearby node that
    comes first in a pseudo-random order, which shrinks the graph by a constant factor in expectation. Even a
    long path therefore needs only a logarithmic number of rounds, each cheaper than the last.
    """
    edges = materialize(edges, "links")
    mappings = []
    while not mappings or not edges.isEmpty():
        hot_keys = HotKeys(edges, ["src"])
        mapping = materialize(
            _min_hash_neighbour_labels(edges, hot_keys, seed=len(mappings)), "moves"
        )
        mappings.append(mapping)
        for _ in range(2):
            # Relabel one endpoint and reverse the edge. Edges are symmetric, so both endpoints have the same hot keys.
            labelled = hot_keys.join(
                edges, mapping.withColumnRenamed("number", "src"), spread_by=["dst"]
            )
            edges = labelled.select(
                F.col("dst").alias("src"), F.col("label").alias("dst")
            )
        edges = materialize(
            edges.filter(F.col("src") != F.col("dst")).distinct(), "links"
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = salted_join(
            mapping,
            roots.toDF("label", "root"),
            on=["label"],
            spread_by=["number"],
            how="left",
        )
        roots = resolved.select("number", F.coalesce("root", "label").alias("label"))
    return roots


def _min_hash_neighbour_labels(
    edges: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Label each `number` with the node that has the smallest hash within `_CONTRACTION_RADIUS` hops."""
    min_hash_label = F.min(F.struct(F.xxhash64(F.lit(seed), "label"), "label"))[
        "label"
    ].alias("label")
    labelled = edges.withColumn("label", F.col("src"))
    for _ in range(_CONTRACTION_RADIUS):
        labels = (
            labelled.select(F.explode(F.array("src", "dst")).alias("number"), "label")
            .groupBy("number")
            .agg(min_hash_label)
        )
        labelled = hot_keys.join(
            edges, labels.withColumnRenamed("number", "src"), spread_by=["dst"]
        )
    return labels


def with_label_sizes(labels: DataFrame) -> DataFrame:
    """Add the `size` and smallest number (`least`) of each `label` group to its rows."""
    labels = materialize(labels, "labels")
    label_stats = labels.groupBy("label").agg(
        F.count("*").alias("size"), F.min("number").alias("least")
    )
    return salted_join(labels, label_stats, on=["label"], spread_by=["number"])
