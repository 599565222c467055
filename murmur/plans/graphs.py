"""Graph reports: reply and reaction networks, degrees, ties, communities, PageRank, mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.graph_algorithms import connected_components, label_propagation, pagerank
from murmur.operators.network import (
    MIN_WEIGHT,
    REACTION,
    REPLY,
    directed_edges,
    interaction_network,
    network_tables,
    strong_edges,
)
from murmur.operators.users import member_offsets
from murmur.plans.common import KEPT_CTE, REACTION_EVENTS_CTE, load_kept, load_members, run_all
from murmur.session import materialize, new_run_dir

# Mentions in raw text: '<@' + an id of upper-case letters and digits + '>'.
MENTION_ID_PATTERN = r"<@([A-Z0-9]+)>"


def network(spark: SparkSession, root: str, kind: str, min_weight: int = MIN_WEIGHT) -> dict[str, DataFrame]:
    """All tables of one interaction graph: nodes, labelled edges, distribution, graph."""
    needs = ("parent_user_id",) if kind == REPLY else ("reactions",)
    return interaction_network(load_kept(spark, root, require=needs), load_members(spark, root), kind, min_weight)


def written_edges(spark: SparkSession, root: str, kind: str, min_weight: int = MIN_WEIGHT) -> DataFrame:
    """Strong directed edges, counted once and read back, for jobs that derive several tables from them."""
    needs = ("parent_user_id",) if kind == REPLY else ("reactions",)
    return materialize(strong_edges(directed_edges(load_kept(spark, root, require=needs), kind), min_weight))


def write_network(spark: SparkSession, root: str, kind: str, out: str, min_weight: int = MIN_WEIGHT) -> dict[str, str]:
    """Write one graph's tables under ``out`` as concurrent jobs: nodes ``(node, id, label)``,
    labelled directed edges ``(target, source, weight, target_name, source_name)``, the weight
    distribution, and the numbered undirected graph.  Returns table -> path.
    """
    frames = network_tables(written_edges(spark, root, kind, min_weight), load_members(spark, root))
    paths = {name: f"{out}/{name}" for name in frames}
    run_all([lambda n=n: frames[n].write.mode("overwrite").parquet(paths[n]) for n in frames])
    return paths


def reply_network(spark: SparkSession, root: str) -> DataFrame:
    """Undirected graph of strong reply ties, with node numbers and labels.

    The nodes, labelled edges and weight distribution are written beside it.
    """
    return spark.read.parquet(write_network(spark, root, REPLY, new_run_dir(spark, "reply-network"))["graph"])


def reaction_network(spark: SparkSession, root: str) -> DataFrame:
    """Undirected graph of strong reaction ties, with node numbers and labels.

    The nodes, labelled edges and weight distribution are written beside it.
    """
    return spark.read.parquet(write_network(spark, root, REACTION, new_run_dir(spark, "reaction-network"))["graph"])


def reply_weight_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Labelled strong reply edges per weight."""
    return network(spark, root, REPLY)["distribution"]


def reaction_weight_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Labelled strong reaction edges per weight."""
    return network(spark, root, REACTION)["distribution"]


_PAIRS = {
    REPLY: """pairs AS (SELECT "user" AS source, parent_user_id AS target FROM kept WHERE parent_user_id IS NOT NULL)""",
    REACTION: REACTION_EVENTS_CTE.strip() + """,
pairs AS (SELECT msg_reactor AS source, msg_owner AS target FROM events)""",
}


def _graph_sql(kind: str) -> str:
    return "WITH" + KEPT_CTE + ",\n" + _PAIRS[kind] + """,
e AS (SELECT target, source, count(*) AS weight FROM pairs WHERE source <> target GROUP BY 1, 2 HAVING count(*) >= 10),
lab AS (SELECT id, min(name) AS label FROM chat_members WHERE id IS NOT NULL AND id <> 'id' GROUP BY id),
ends AS (SELECT source AS id FROM e UNION SELECT target FROM e),
nodes AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS node, id FROM ends),
u AS (SELECT least(source, target) AS id_a, greatest(source, target) AS id_b, max(weight) AS weight FROM e GROUP BY 1, 2)
SELECT na.node AS node_a, nb.node AS node_b, u.id_a, u.id_b, la.label AS label_a, lb.label AS label_b, u.weight
FROM u JOIN nodes na ON na.id = u.id_a JOIN nodes nb ON nb.id = u.id_b
LEFT JOIN lab la ON la.id = u.id_a LEFT JOIN lab lb ON lb.id = u.id_b
"""


def _distribution_sql(kind: str) -> str:
    return "WITH" + KEPT_CTE + ",\n" + _PAIRS[kind] + """,
e AS (SELECT target, source, count(*) AS weight FROM pairs WHERE source <> target GROUP BY 1, 2 HAVING count(*) >= 10),
ident AS (SELECT id, name FROM chat_members WHERE id IS NOT NULL AND id <> 'id'),
j AS (SELECT e.weight FROM e LEFT JOIN ident t ON t.id = e.target LEFT JOIN ident s ON s.id = e.source)
SELECT weight, count(*) AS distribution FROM j GROUP BY weight
"""


REPLY_NETWORK_SQL = _graph_sql(REPLY)
REACTION_NETWORK_SQL = _graph_sql(REACTION)
REPLY_WEIGHT_DISTRIBUTION_SQL = _distribution_sql(REPLY)
REACTION_WEIGHT_DISTRIBUTION_SQL = _distribution_sql(REACTION)


def _both_kinds(kept: DataFrame) -> DataFrame:
    """``(kind, source, target, weight)`` for replies and reactions, all weights."""
    return directed_edges(kept, REPLY).withColumn("kind", F.lit(REPLY)).unionByName(
        directed_edges(kept, REACTION).withColumn("kind", F.lit(REACTION))
    )


def member_degree(spark: SparkSession, root: str) -> DataFrame:
    """Each member's in and out degree and weight in the reply and reaction graphs."""
    edges = _both_kinds(load_kept(spark, root, require=("parent_user_id", "reactions")))
    out = edges.groupBy("kind", F.col("source").alias("member_id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("out_weight")
    )
    inc = edges.groupBy("kind", F.col("target").alias("member_id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("in_weight")
    )
    zero = F.lit(0).cast("bigint")
    return out.join(inc, ["kind", "member_id"], "full").select(
        "kind",
        "member_id",
        F.coalesce("out_degree", zero).alias("out_degree"),
        F.coalesce("in_degree", zero).alias("in_degree"),
        F.coalesce("out_weight", zero).cast("bigint").alias("out_weight"),
        F.coalesce("in_weight", zero).cast("bigint").alias("in_weight"),
    )


MEMBER_DEGREE_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
pairs AS (
  SELECT 'reply' AS kind, "user" AS source, parent_user_id AS target FROM kept WHERE parent_user_id IS NOT NULL
  UNION ALL SELECT 'reaction', msg_reactor, msg_owner FROM events
),
e AS (SELECT kind, source, target, count(*) AS w FROM pairs WHERE source <> target GROUP BY 1, 2, 3),
o AS (SELECT kind, source AS member_id, count(*) AS od, sum(w) AS ow FROM e GROUP BY 1, 2),
i AS (SELECT kind, target AS member_id, count(*) AS idg, sum(w) AS iw FROM e GROUP BY 1, 2)
SELECT COALESCE(o.kind, i.kind) AS kind, COALESCE(o.member_id, i.member_id) AS member_id,
       COALESCE(od, 0) AS out_degree, COALESCE(idg, 0) AS in_degree,
       CAST(COALESCE(ow, 0) AS BIGINT) AS out_weight, CAST(COALESCE(iw, 0) AS BIGINT) AS in_weight
FROM o FULL JOIN i ON o.kind = i.kind AND o.member_id = i.member_id
"""


def reciprocal_ties(spark: SparkSession, root: str, strong: int = MIN_WEIGHT) -> DataFrame:
    """Pairs of members who reply to each other, with the weight each way.

    Directed weights are folded onto their unordered pair in one grouped
    aggregate, so no self-join of the edge list is needed.
    """
    edges = directed_edges(load_kept(spark, root, require=("parent_user_id",)), REPLY)
    lo, hi = F.least("source", "target"), F.greatest("source", "target")
    pairs = edges.groupBy(lo.alias("a"), hi.alias("b")).agg(
        F.sum(F.when(F.col("source") == lo, F.col("weight"))).cast("bigint").alias("a_to_b"),
        F.sum(F.when(F.col("source") == hi, F.col("weight"))).cast("bigint").alias("b_to_a"),
    )
    return pairs.where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull()).withColumn(
        "both_strong", (F.col("a_to_b") >= strong) & (F.col("b_to_a") >= strong)
    )


RECIPROCAL_TIES_SQL = "WITH" + KEPT_CTE + """,
e AS (SELECT "user" AS s, parent_user_id AS t, count(*) AS w FROM kept
      WHERE parent_user_id IS NOT NULL AND "user" <> parent_user_id GROUP BY 1, 2)
SELECT x.s AS a, x.t AS b, x.w AS a_to_b, y.w AS b_to_a, (x.w >= 10 AND y.w >= 10) AS both_strong
FROM e x JOIN e y ON x.s = y.t AND x.t = y.s WHERE x.s < x.t
"""


def _strong_links(kept: DataFrame, min_weight: int = MIN_WEIGHT) -> DataFrame:
    """Undirected ``(a, b)`` links with a directed weight of ``min_weight`` in either kind."""
    strong = _both_kinds(kept).where(F.col("weight") >= min_weight)
    return strong.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()


def interaction_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the strong reply-or-reaction graph, named by least id."""
    comps = connected_components(_strong_links(load_kept(spark, root, require=("parent_user_id", "reactions"))))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("id").alias("member_id"), "component", "size")


def label_propagation_communities(spark: SparkSession, root: str, max_rounds: int = 20) -> DataFrame:
    """Communities of the weighted interaction graph by label propagation.

    The graph joins two members by the total number of replies and reactions
    between them in both directions; each member repeatedly adopts the label
    that weighs most among its neighbours.
    """
    edges = _both_kinds(load_kept(spark, root, require=("parent_user_id", "reactions")))
    weighted = edges.groupBy(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).agg(
        F.sum("weight").alias("weight")
    )
    comms = label_propagation(weighted, max_rounds)
    sizes = comms.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return comms.join(sizes, "community").select(F.col("id").alias("member_id"), "community", "size")


def member_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of members in the weighted reply graph (damping 0.85, tolerance 1e-10)."""
    edges = directed_edges(load_kept(spark, root, require=("parent_user_id",)), REPLY)
    return pagerank(edges).select(F.col("id").alias("member_id"), "rank")


def mention_network(spark: SparkSession, root: str) -> DataFrame:
    """Directed mention counts from a message's author to each id it mentions."""
    kept = load_kept(spark, root, require=("user",)).where(F.col("user").isNotNull())
    mentions = kept.select(
        F.col("user").alias("source"), F.explode(F.regexp_extract_all("text", F.lit(MENTION_ID_PATTERN), 1)).alias("target")
    )
    return (
        mentions.where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


MENTION_NETWORK_SQL = "WITH" + KEPT_CTE + """,
m AS (SELECT "user" AS source, unnest(regexp_extract_all(text, '<@([A-Z0-9]+)>', 1)) AS target
      FROM kept WHERE "user" IS NOT NULL AND text IS NOT NULL)
SELECT source, target, count(*) AS mentions FROM m WHERE source <> target GROUP BY 1, 2
"""


def zone_interaction_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Interactions and distinct pairs by kind and whole-hour gap between the two members' offsets.

    Interactions are counted per directed pair first, so only the pair list
    meets the member offsets.
    """
    edges = _both_kinds(load_kept(spark, root, require=("parent_user_id", "reactions")))
    offsets = member_offsets(load_members(spark, root)).where(F.col("tz_offset").isNotNull())
    src = offsets.select(F.col("id").alias("source"), F.col("tz_offset").alias("so"))
    dst = offsets.select(F.col("id").alias("target"), F.col("tz_offset").alias("to"))
    gaps = edges.join(src, "source").join(dst, "target").withColumn(
        "gap_hours", F.floor(F.abs(F.col("so") - F.col("to")) / 3600).cast("int")
    )
    return gaps.groupBy("kind", "gap_hours").agg(
        F.sum("weight").cast("bigint").alias("interactions"), F.count(F.lit(1)).alias("pairs")
    )


ZONE_INTERACTION_AFFINITY_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
pairs AS (
  SELECT 'reply' AS kind, "user" AS source, parent_user_id AS target FROM kept WHERE parent_user_id IS NOT NULL
  UNION ALL SELECT 'reaction', msg_reactor, msg_owner FROM events
),
offs AS (
  SELECT id, tz_offset FROM (
    SELECT id, tz_offset, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST,
                                             tz_offset DESC NULLS LAST) AS rn
    FROM chat_members WHERE id IS NOT NULL AND id <> 'id') WHERE rn = 1 AND tz_offset IS NOT NULL
)
SELECT kind, CAST(floor(abs(s.tz_offset - t.tz_offset) / 3600) AS INTEGER) AS gap_hours,
       count(*) AS interactions, count(DISTINCT (p.source, p.target)) AS pairs
FROM pairs p JOIN offs s ON s.id = p.source JOIN offs t ON t.id = p.target
WHERE p.source <> p.target
GROUP BY 1, 2
"""
