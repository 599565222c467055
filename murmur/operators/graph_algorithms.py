"""Iterative graph algorithms as DataFrame loops: components, label propagation, PageRank.

Each round joins the edge list with the current per-node values and
aggregates per node.  A round refers to the previous values more than once,
so an uncut plan would grow geometrically with the rounds; every round's
values are therefore checkpointed to the session's shared checkpoint folder
(computed once into memory, then written from there).  The plan stays one
round deep, and a lost executor never recomputes earlier rounds.

The per-node table is joined to the edges by broadcast when the node count,
measured before the loop, is at most ``BROADCAST_NODES``; a larger graph
uses shuffle joins.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import shared_dir

# Per-node tables up to this many rows (a few tens of MB) are broadcast.
BROADCAST_NODES = 2_000_000


# PageRank rounds between checkpoints (its plan grows by one round at a time).
PAGERANK_CHECKPOINT_EVERY = 5
# Rows per partition of a round's checkpointed per-node table.
NODES_PER_PARTITION = 200_000


def _cut(df: DataFrame, nodes: int | None = None) -> DataFrame:
    """Materialise one round's values as a checkpoint and return it.

    The values are computed once into memory and written from there to the
    shared checkpoint folder; the returned frame reads the checkpoint.  When
    the node count is known the finished rows are first packed into partitions
    of about ``NODES_PER_PARTITION`` rows, so a small graph is not spread over
    hundreds of near-empty partitions every round.  Packing shuffles these few
    rows once more; the joins and aggregates before it keep all their tasks.
    """
    shared_dir(df.sparkSession)
    if nodes is not None:
        df = df.repartition(max(1, -(-nodes // NODES_PER_PARTITION)))
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def _warn_unsettled(what: str, rounds: int) -> None:
    warnings.warn(f"{what} had not settled after {rounds} rounds; the result is that of the last one", stacklevel=3)


def _unsettled(what: str, rounds: int) -> RuntimeError:
    return RuntimeError(f"{what} had not settled after {rounds} rounds; allow more with max_rounds")


def _small(df: DataFrame, nodes: int) -> DataFrame:
    return F.broadcast(df) if nodes <= BROADCAST_NODES else df


def connected_components(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(id, component)``: each id's component is the least id reachable from it.

    ``links`` holds undirected ``(a, b)`` pairs.  Each round every node takes
    the least label among itself and its neighbours, then jumps to its
    label's label (pointer jumping), which roughly halves the remaining
    distance per round.  Raises an error rather than return unfinished
    components after ``max_rounds``.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().persist()
    labels = _cut(both.select(F.col("a").alias("id")).distinct().withColumn("label", F.col("id")))
    nodes = labels.count()
    for round_no in range(1, max_rounds + 1):
        via_neighbours = (
            both.join(_small(labels.withColumnRenamed("id", "b"), nodes), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("nlabel"))
        )
        stepped = labels.join(via_neighbours, "id").select(
            "id", F.col("label").alias("old"), F.least("label", "nlabel").alias("label")
        )
        hops = stepped.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(_small(hops, nodes), "label").select(
            "id", "old", F.least("label", "hop").alias("label")
        )
        jumped = _cut(jumped, nodes)
        changed = jumped.agg(F.count_if(F.col("label") != F.col("old"))).first()[0]
        labels = jumped.select("id", "label")
        if changed == 0:
            break
    else:
        raise _unsettled("connected components", max_rounds)
    both.unpersist()
    return labels.select("id", F.col("label").alias("component"))


def label_propagation(weighted: DataFrame, max_rounds: int = 20) -> DataFrame:
    """``(id, community)`` by synchronous weighted label propagation.

    ``weighted`` holds undirected ``(a, b, weight)``.  Each round a node takes
    the label with the greatest total weight among its neighbours (ties: the
    least label); a node keeps its label when that label is among the best.
    Stops when no label changes or after ``max_rounds``.
    """
    both = weighted.select("a", "b", "weight").union(
        weighted.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    )
    both = both.groupBy("a", "b").agg(F.sum("weight").alias("weight")).persist()
    labels = _cut(both.select(F.col("a").alias("id")).distinct().withColumn("label", F.col("id")))
    nodes = labels.count()
    for round_no in range(1, max_rounds + 1):
        scores = (
            both.join(_small(labels.withColumnRenamed("id", "b"), nodes), "b")
            .groupBy(F.col("a").alias("id"), "label")
            .agg(F.sum("weight").alias("score"))
        )
        own = labels.withColumnRenamed("label", "old")
        best = scores.join(_small(own, nodes), "id").groupBy("id", "old").agg(F.max("score").alias("top_score"))
        # Among the best-scoring labels: keep the current one if present, else the least label.
        kept = scores.join(best.select("id", "top_score", "old"), "id").where(F.col("score") == F.col("top_score"))
        choice = kept.groupBy("id", "old").agg(
            F.max(F.when(F.col("label") == F.col("old"), F.col("label"))).alias("own_best"),
            F.min("label").alias("least_best"),
        )
        new = choice.select("id", "old", F.coalesce("own_best", "least_best").alias("label"))
        new = _cut(new, nodes)
        changed = new.agg(F.count_if(F.col("label") != F.col("old"))).first()[0]
        labels = new.select("id", "label")
        if changed == 0:
            break
    else:
        _warn_unsettled("label propagation", max_rounds)
    both.unpersist()
    return labels.select("id", F.col("label").alias("community"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """``(id, rank)``: weighted PageRank with dangling mass spread evenly.

    ``edges`` holds directed ``(source, target, weight)``.  rank(v) =
    (1 - d)/n + d * (sum over u->v of rank(u) * w(u,v) / out_weight(u)
    + sum of dangling ranks / n), from 1/n until no rank moves by more than
    ``tol``; an error is raised if that takes more than ``max_rounds``.

    Every node also gets a zero-weight edge to itself, which carries its
    previous rank and dangling flag through the same join and aggregate as
    its incoming contributions.  A round therefore reads the previous ranks
    once, its plan grows by one round at a time, and it is enough to
    checkpoint every ``PAGERANK_CHECKPOINT_EVERY`` rounds; in between, each
    round is held in memory, fully computed by the aggregate that measures
    convergence and the dangling mass.

    Nodes are numbered first, and the edges are held by number, dealt by target:
    a round that gets its ranks by broadcast moves no edge between tasks.
    """
    edges = edges.select("source", "target", "weight").persist()
    out_w = edges.groupBy("source").agg(F.sum("weight").alias("out_w"))
    ends = edges.select(F.col("source").alias("id")).union(edges.select(F.col("target").alias("id"))).distinct()
    nodes = _cut(
        ends.join(out_w.withColumnRenamed("source", "id"), "id", "left").withColumn("node", F.monotonically_increasing_id())
    )
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return nodes.select("id", F.lit(0.0).alias("rank"))
    sources = nodes.select(F.col("id").alias("source"), F.col("node").alias("from"), "out_w")
    targets = nodes.select(F.col("id").alias("target"), F.col("node").alias("to"))
    weighted = edges.join(_small(sources, n), "source").join(_small(targets, n), "target").select(
        "from", "to", (F.col("weight") / F.col("out_w")).alias("p"), F.lit(False).alias("self")
    )
    loops = nodes.select(F.col("node").alias("from"), F.col("node").alias("to"), F.lit(0.0).alias("p"), F.lit(True).alias("self"))
    links = weighted.unionByName(loops).repartition("to").persist()
    ranks = nodes.select("node", F.col("out_w").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    base = (1 - damping) / n
    held = None
    for round_no in range(1, max_rounds + 1):
        flow = links.join(
            _small(ranks.select(F.col("node").alias("from"), "rank", "dangling"), n), "from"
        ).groupBy(F.col("to").alias("node")).agg(
            F.sum(F.when(~F.col("self"), F.col("rank") * F.col("p"))).alias("c"),
            F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
            F.max(F.when(F.col("self"), F.col("dangling"))).alias("dangling"),
        )
        new = flow.select(
            "node",
            "dangling",
            "old",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
        )
        if round_no % PAGERANK_CHECKPOINT_EVERY == 0:
            new = _cut(new, n)
        else:
            new = new.persist()
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = new if round_no % PAGERANK_CHECKPOINT_EVERY else None
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dangling"]
        if stats["delta"] is not None and stats["delta"] <= tol:
            break
    else:
        raise _unsettled("PageRank", max_rounds)
    if held is not None:
        ranks = _cut(ranks, n)
        held.unpersist()
    links.unpersist()
    edges.unpersist()
    return ranks.join(_small(nodes, n), "node").select("id", "rank")
