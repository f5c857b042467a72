"""Predefined call graph queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.analytics import graph, network
from linebook.analytics.similarity import find_similar_pairs
from linebook.plans.defaults import SWITCHBOARD
from linebook.sources.datasets import read_dataset


def calling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of subscribers linked by mutual calls."""
    labels = graph.connected_components(
        network.build_mutual_edges(read_dataset(spark, data_dir, "call_records"))
    )
    return (
        graph.with_label_sizes(labels)
        .select("number", "least", "size")
        .toDF("pnum", "group_id", "group_size")
    )


def calling_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriber communities, such as households and teams, using label propagation."""
    labels = graph.propagate_labels(
        network.build_contact_edges(read_dataset(spark, data_dir, "call_records"))
    )
    return (
        graph.with_label_sizes(labels)
        .select("number", "label", "size")
        .toDF("pnum", "community", "community_size")
    )


def rank_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every number in the call graph."""
    return graph.page_rank(
        network.build_call_edges(read_dataset(spark, data_dir, "call_records"))
    )


def contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's shortest hop count from the switchboard and the contact it is reached through."""
    records = read_dataset(spark, data_dir, "call_records")
    origin = network.subscribers(records.filter(F.col("pnum") == SWITCHBOARD))
    return graph.shortest_hops(
        network.build_contact_edges(records), origin
    ).withColumnRenamed("number", "pnum")


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of subscribers with largely the same contacts, such as second lines and changed numbers."""
    return find_similar_pairs(read_dataset(spark, data_dir, "call_records"))
