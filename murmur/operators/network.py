"""Interaction graphs: who replies to or reacts to whom.

An interaction row runs from an actor (``source``) to the owner of the
message acted on (``target``).  Rows are counted per directed pair *before*
any join (``edge_weights``), so a member who touches most of the graph is
absorbed by partial aggregation, and only the thresholded edge list meets the
member table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.ranking import dense_index
from murmur.operators.reactions import reaction_events
from murmur.operators.users import identities, member_labels

REPLY = "reply"
REACTION = "reaction"
MIN_WEIGHT = 10


def interaction_pairs(kept: DataFrame, kind: str) -> DataFrame:
    """``(source, target)`` rows: replier to thread owner, or reactor to message owner."""
    if kind == REPLY:
        return kept.where(F.col("parent_user_id").isNotNull()).select(
            F.col("user").alias("source"), F.col("parent_user_id").alias("target")
        )
    if kind == REACTION:
        return reaction_events(kept).select(F.col("msg_reactor").alias("source"), F.col("msg_owner").alias("target"))
    raise ValueError(f"unknown interaction kind: {kind}")


def drop_self_interactions(pairs: DataFrame) -> DataFrame:
    """Drop rows whose ends are equal; a null end is dropped too."""
    return pairs.where(F.col("source") != F.col("target"))


def edge_weights(pairs: DataFrame) -> DataFrame:
    """Directed ``(target, source, weight)``: interactions per pair."""
    return pairs.groupBy("target", "source").agg(F.count(F.lit(1)).alias("weight"))


def strong_edges(edges: DataFrame, min_weight: int = MIN_WEIGHT) -> DataFrame:
    """Directed edges with ``weight >= min_weight``."""
    return edges.where(F.col("weight") >= min_weight)


def directed_edges(kept: DataFrame, kind: str) -> DataFrame:
    """All directed weighted edges of one kind, self pairs and null ends dropped."""
    return edge_weights(drop_self_interactions(interaction_pairs(kept, kind)))


def label_edges(edges: DataFrame, identities: DataFrame) -> DataFrame:
    """``target, source, weight, target_name, source_name`` by two left joins.

    An end with several identity rows repeats the edge once per row, as a
    plain left join does.
    """
    ident = identities.select("id", "name")
    t = ident.select(F.col("id").alias("target"), F.col("name").alias("target_name"))
    s = ident.select(F.col("id").alias("source"), F.col("name").alias("source_name"))
    return edges.join(t, "target", "left").join(s, "source", "left").select(
        "target", "source", "weight", "target_name", "source_name"
    )


def weight_distribution(labelled: DataFrame) -> DataFrame:
    """Edges per weight."""
    return labelled.groupBy("weight").agg(F.count(F.lit(1)).alias("distribution"))


def graph_nodes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct ends of the edges, numbered in ascending id order, with a label."""
    ends = edges.select(F.col("source").alias("id")).union(edges.select(F.col("target").alias("id"))).distinct()
    numbered = dense_index(ends, "id", "node")
    return numbered.join(labels, "id", "left").select("node", "id", "label")


def undirected_edges(edges: DataFrame) -> DataFrame:
    """One edge per unordered pair, keeping the larger directed weight."""
    return edges.groupBy(
        F.least("source", "target").alias("id_a"), F.greatest("source", "target").alias("id_b")
    ).agg(F.max("weight").alias("weight"))


def index_edges(undirected: DataFrame, nodes: DataFrame) -> DataFrame:
    """Undirected edges with node numbers and labels on both ends."""
    a = nodes.select(F.col("id").alias("id_a"), F.col("node").alias("node_a"), F.col("label").alias("label_a"))
    b = nodes.select(F.col("id").alias("id_b"), F.col("node").alias("node_b"), F.col("label").alias("label_b"))
    return undirected.join(a, "id_a").join(b, "id_b").select(
        "node_a", "node_b", "id_a", "id_b", "label_a", "label_b", "weight"
    )


def interaction_network(
    kept: DataFrame, members: DataFrame, kind: str, min_weight: int = MIN_WEIGHT
) -> dict[str, DataFrame]:
    """The whole graph job for one kind: nodes, labelled edges, distribution, undirected graph."""
    return network_tables(strong_edges(directed_edges(kept, kind), min_weight), members)


def network_tables(strong: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """The four tables of a graph from its strong directed edges."""
    ident = identities(members)
    labelled = label_edges(strong, ident)
    nodes = graph_nodes(strong, member_labels(members))
    return {
        "nodes": nodes,
        "edges": labelled,
        "distribution": weight_distribution(labelled),
        "graph": index_edges(undirected_edges(strong), nodes),
    }
