"""Emoji reports: most used emoji, use over time, heavy hitters, co-use."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.time import epoch_seconds
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.operators.reactions import reaction_counts, reaction_events
from murmur.operators.reactions import reaction_summaries as summarize_reactions
from murmur.operators.sketches import heavy_hitters
from murmur.plans.common import KEPT_CTE, REACTION_EVENTS_CTE, load_kept
from murmur.sources import tables

# The ten most used emoji: reaction rows per name, ties by name.
TOP_REACTIONS_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS rank,
       name, count(*) AS count
FROM events WHERE name IS NOT NULL
GROUP BY name
ORDER BY count DESC, name
LIMIT 10
"""


def top_reactions(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The ``limit`` most used emoji, one reaction row per listed reactor."""
    counts = reaction_counts(reaction_events(load_kept(spark, root, require=("reactions",))))
    return top_k(counts, limit, [F.desc("count"), F.asc("name")]).select("rank", "name", "count")


def _dated_reaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reaction rows with the message's month; null times and names left out."""
    kept = load_kept(spark, root, time=True, require=("reactions",))
    return (
        reaction_events(kept, keep=("time",))
        .where(F.col("time").isNotNull() & F.col("name").isNotNull())
        .withColumn("month", F.date_format("time", "yyyy-MM"))
    )


def emoji_use_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Reaction rows per (month, emoji)."""
    return _dated_reaction_rows(spark, root).groupBy("month", "name").agg(F.count(F.lit(1)).alias("count"))


EMOJI_USE_OVER_TIME_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """
SELECT strftime(time, '%Y-%m') AS month, name, count(*) AS count
FROM events WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
"""


def monthly_top_emoji(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """The ``limit`` most used emoji of each month, ranked (ties by name)."""
    counts = emoji_use_over_time(spark, root)
    ranked = top_k_per_group(counts, limit, ["month"], [F.desc("count"), F.asc("name")])
    return ranked.select("month", F.col("rank").cast("int"), "name", "count")


MONTHLY_TOP_EMOJI_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
c AS (SELECT strftime(time, '%Y-%m') AS month, name, count(*) AS count
      FROM events WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, name) AS INTEGER) AS rank,
             name, count FROM c)
SELECT month, rank, name, count FROM r WHERE rank <= 3
"""


def approx_top_emoji(spark: SparkSession, root: str, counters: int = 100, report_share: float = 0.04) -> DataFrame:
    """Heavy-hitter emoji per month from bounded Misra-Gries summaries.

    Each partition keeps at most ``counters`` counters per month, so memory
    is bounded whatever the number of distinct emoji; summaries are then
    merged per month.  A counter undercounts by at most N / (counters + 1)
    and never overcounts, so with 100 counters the error is under 1% of the
    month's reaction rows.  An emoji is reported when its estimate reaches
    ``report_share`` of the month's rows: every emoji with at least 5% is
    reported and none with under 4%.
    """
    rows = _dated_reaction_rows(spark, root).select("month", "name")
    return heavy_hitters(rows, "month", "name", counters, report_share)


def emoji_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of emoji on the same message, with the number of messages.

    Messages are first grouped by their sorted set of emoji; pairs are formed
    once per distinct set and weighted by the messages holding it.
    """
    kept = load_kept(spark, root, require=("reactions",))
    names = F.array_sort(
        F.array_distinct(
            F.transform(
                F.filter(
                    F.coalesce(F.col("reactions"), F.array()),
                    lambda r: r.isNotNull() & r["name"].isNotNull() & (F.coalesce(F.size(r["users"]), F.lit(0)) > 0),
                ),
                lambda r: r["name"],
            )
        )
    )
    sets = kept.select(names.alias("names")).where(F.size("names") >= 2).groupBy("names").agg(F.count(F.lit(1)).alias("w"))
    return (
        sets.select("w", "names", F.posexplode("names").alias("i", "first"))
        .select("w", "first", F.explode(F.slice("names", F.col("i") + 2, F.lit(1 << 30))).alias("second"))
        .groupBy("first", "second")
        .agg(F.sum("w").cast("bigint").alias("messages"))
    )


EMOJI_COOCCURRENCE_SQL = "WITH" + KEPT_CTE + """,
k AS (SELECT row_number() OVER () AS rid, reactions FROM kept),
e AS (SELECT DISTINCT rid, r.name AS name FROM (SELECT rid, unnest(reactions) AS r FROM k)
      WHERE r IS NOT NULL AND r.name IS NOT NULL AND COALESCE(len(r.users), 0) > 0)
SELECT a.name AS first, b.name AS second, count(*) AS messages
FROM e a JOIN e b ON a.rid = b.rid AND a.name < b.name GROUP BY 1, 2
"""


def reaction_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per (message, emoji) with the declared count and listed reactors."""
    return summarize_reactions(load_kept(spark, root, require=("reactions",))).select(
        "client_msg_id", "user", "channel_name", "name", "count", "users", "listed"
    )


REACTION_SUMMARIES_SQL = "WITH" + KEPT_CTE + """
SELECT client_msg_id, "user", channel_name, r.name AS name, r.count AS count, r.users AS users,
       CAST(COALESCE(len(r.users), 0) AS INTEGER) AS listed
FROM (SELECT client_msg_id, "user", channel_name, unnest(reactions) AS r FROM kept) WHERE r IS NOT NULL
"""


def reaction_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reaction elements whose declared count is null or differs from the listed users."""
    rows = reaction_summaries(spark, root)
    return rows.where(F.col("count").isNull() | (F.col("count") != F.col("listed"))).select(
        "client_msg_id", "channel_name", "name", "count", "listed"
    )


REACTION_COUNT_MISMATCH_SQL = "WITH" + KEPT_CTE + """,
s AS (SELECT client_msg_id, channel_name, r.name AS name, r.count AS count,
             CAST(COALESCE(len(r.users), 0) AS INTEGER) AS listed
      FROM (SELECT client_msg_id, channel_name, unnest(reactions) AS r FROM kept) WHERE r IS NOT NULL)
SELECT * FROM s WHERE count IS NULL OR count <> listed
"""


def emoji_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Reaction rows per channel and emoji, with the emoji's share of the channel's reaction rows.

    One reaction row per listed reactor of each reaction element of a kept
    message; null names are left out.
    """
    events = reaction_events(load_kept(spark, root, require=("reactions",))).where(F.col("name").isNotNull())
    counts = events.groupBy("channel_name", "name").agg(F.count(F.lit(1)).alias("count"))
    per_channel = Window.partitionBy("channel_name")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(per_channel))


EMOJI_BY_CHANNEL_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
c AS (SELECT channel_name, name, count(*) AS count FROM events WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT channel_name, name, count, count / sum(count) OVER (PARTITION BY channel_name) AS share FROM c
"""


def least_reaching(counts: DataFrame, shares: dict[str, tuple[int, int]], block: int = 3600) -> DataFrame:
    """Exact quantiles per ``name`` of values given as ``(name, value, n)``: ``n`` times ``value``.

    ``shares`` maps a column name to a fraction, as numerator and denominator;
    the column holds the least value that at least this share doesn't exceed.
    Running sums over blocks of ``block`` values find the block first, then
    the value within it, so no step orders all values of a name.
    """
    blocks = counts.groupBy("name", F.floor(F.col("value") / block).alias("block")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("name")
    running = whole.orderBy("block")
    blocks = blocks.select("name", "block", F.sum("n").over(whole).alias("total"), (F.sum("n").over(running) - F.col("n")).alias("before"), "n")
    reaches = lambda upto, share: upto * share[1] >= F.col("total") * share[0]
    holds = [reaches(F.col("before") + F.col("n"), s) & ~reaches(F.col("before"), s) for s in shares.values()]
    chosen = blocks.where(reduce(or_, holds)).drop("n")
    inside = counts.withColumn("block", F.floor(F.col("value") / block)).join(chosen, ["name", "block"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("name", "block").orderBy("value"))
    placed = inside.withColumn("upto", upto)
    return placed.groupBy("name").agg(
        F.first("total").alias("total"), *(F.min(F.when(reaches(F.col("upto"), s), F.col("value"))).alias(c) for c, s in shares.items())
    )


def emoji_reaction_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per emoji: reactions, and the seconds within which half and nine tenths of them came."""
    key = ("channel_name", "message_ts", "name", "user")
    events = tables.read_table(spark, root, tables.REACTION_EVENTS).dropna(subset=list(key))
    latency = (epoch_seconds("event_ts") - epoch_seconds("message_ts")).alias("latency")
    first = events.select(*key, latency).where("latency >= 0").groupBy(*key).agg(F.min("latency").alias("value"))
    counts = first.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = least_reaching(counts, {"median_seconds": (1, 2), "p90_seconds": (9, 10)})
    return found.select("name", F.col("total").alias("reactions"), "median_seconds", "p90_seconds")


EMOJI_REACTION_LATENCY_SQL = r"""
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(message_ts, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(floor(CAST(message_ts AS DECIMAL(38,12))) AS BIGINT) END AS m,
         CASE WHEN regexp_full_match(event_ts, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(floor(CAST(event_ts AS DECIMAL(38,12))) AS BIGINT) END AS t
  FROM chat_reaction_events WHERE name IS NOT NULL AND "user" IS NOT NULL
),
r AS (SELECT name, min(t - m) AS latency FROM e WHERE t >= m GROUP BY channel_name, message_ts, name, "user")
SELECT name, count(*) AS reactions, quantile_disc(latency, 0.5) AS median_seconds, quantile_disc(latency, 0.9) AS p90_seconds FROM r GROUP BY name
"""
