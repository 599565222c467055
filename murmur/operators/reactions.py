"""Reactions: one row per (message, emoji), or per (message, emoji, reactor).

Popularity is the number of listed reactors: the declared ``count`` of an
element is not trusted (it can exceed the list).  Null and empty arrays, and
null elements, produce no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reaction_summaries(messages: DataFrame, keep: tuple[str, ...] = ("client_msg_id", "user", "channel_name")) -> DataFrame:
    """One row per reaction element: ``name``, declared ``count``, ``users``, ``listed``."""
    return (
        messages.select(*keep, F.explode("reactions").alias("r"))
        .where(F.col("r").isNotNull())
        .select(
            *keep,
            F.col("r.name").alias("name"),
            F.col("r.count").alias("count"),
            F.col("r.users").alias("users"),
            F.coalesce(F.size("r.users"), F.lit(0)).cast("int").alias("listed"),
        )
    )


def reaction_events(messages: DataFrame, keep: tuple[str, ...] = ("client_msg_id", "channel_name")) -> DataFrame:
    """One row per listed reactor: ``msg_owner`` (message author), ``name``, ``msg_reactor``.

    ``keep`` names further message columns to carry along (for example a
    time or month column).
    """
    carry = [c for c in keep if c != "user"]
    return (
        messages.select(*carry, F.col("user").alias("msg_owner"), F.explode("reactions").alias("r"))
        .select(*carry, "msg_owner", F.col("r.name").alias("name"), F.explode("r.users").alias("msg_reactor"))
    )


def reaction_counts(events: DataFrame) -> DataFrame:
    """Reaction rows per emoji, null names left out."""
    return events.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("count"))
