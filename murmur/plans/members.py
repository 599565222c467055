"""Member reports: time zones, profiles, statuses, namesakes and unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.ranking import top_k
from murmur.operators.reactions import reaction_events
from murmur.operators.users import (
    clean_users,
    drop_blank_users,
    identities,
    latest_per_id,
    nest_user_profile,
    trimmed_handle,
)
from murmur.plans.common import KEPT_CTE, REACTION_EVENTS_CTE, load_kept, load_members
from murmur.schemas import USER_STATUS_FIELDS

COMPLETE_MEMBER_COLUMNS = ("id", "name", "real_name", "tz", "tz_label", "tz_offset", "deleted", "is_bot", "updated")

# Latest record rule for status reports: greatest updated, then deleted, then name.
STATUS_ORDER = ("updated", "deleted", "name")


def timezone_counts(users: DataFrame) -> DataFrame:
    """Members per (tz, tz_label); rows with a null in either are left out."""
    return (
        users.where(F.col("tz").isNotNull() & F.col("tz_label").isNotNull())
        .groupBy("tz", "tz_label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_timezones(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """The ``limit`` largest time-zone groups of member rows."""
    counts = timezone_counts(clean_users(load_members(spark, root)))
    order = [F.desc("count"), F.asc("tz"), F.asc("tz_label")]
    return top_k(counts, limit, order).select("rank", "tz", "tz_label", "count")


TOP_TIMEZONES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tz, tz_label) AS INTEGER) AS rank,
       tz, tz_label, count(*) AS count
FROM chat_members
WHERE id IS NOT NULL AND tz IS NOT NULL AND tz_label IS NOT NULL
GROUP BY tz, tz_label
ORDER BY count DESC, tz, tz_label
LIMIT 30
"""


def complete_members(spark: SparkSession, root: str) -> DataFrame:
    """Member rows whose text fields are all non-empty (the optional blank filter)."""
    return drop_blank_users(clean_users(load_members(spark, root))).select(*COMPLETE_MEMBER_COLUMNS)


COMPLETE_MEMBERS_SQL = """
SELECT id, name, real_name, tz, tz_label, tz_offset, deleted, is_bot, updated
FROM chat_members
WHERE id IS NOT NULL
  AND name IS DISTINCT FROM '' AND real_name IS DISTINCT FROM ''
  AND tz IS DISTINCT FROM '' AND tz_label IS DISTINCT FROM ''
"""


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each member row as identifiers, location and status records."""
    return nest_user_profile(clean_users(load_members(spark, root)))


def member_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Members per status flag, from each member's latest record."""
    latest = latest_per_id(identities(load_members(spark, root)), STATUS_ORDER)
    aggs = []
    for flag in USER_STATUS_FIELDS:
        aggs.append(F.count_if(F.col(flag)).alias(f"{flag}__members"))
        aggs.append(F.count_if(F.col(flag).isNull()).alias(f"{flag}__unknown"))
    wide = latest.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__members`, `{f}__unknown`" for f in USER_STATUS_FIELDS)
    return wide.selectExpr(f"stack({len(USER_STATUS_FIELDS)}, {stack}) AS (status, members, unknown)")


_USER_PAYLOAD = (
    "deleted, is_admin, is_app_user, is_bot, is_email_confirmed, is_invited_user, is_owner, "
    "is_primary_owner, is_restricted, is_ultra_restricted, name, real_name, tz, tz_label, tz_offset, updated"
)


def latest_member_cte(order: tuple[str, ...]) -> str:
    """SQL for each identity's latest row: ``order`` then every field, all descending, nulls lowest."""
    keys = ", ".join(f"{c} DESC NULLS LAST" for c in (*order, *_USER_PAYLOAD.split(", ")))
    return f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {keys}) AS rn
    FROM chat_members WHERE id IS NOT NULL AND id <> 'id') WHERE rn = 1
)"""


_LATEST_MEMBER_CTE = latest_member_cte(STATUS_ORDER)

MEMBER_STATUS_SUMMARY_SQL = "WITH" + _LATEST_MEMBER_CTE + """
SELECT status, members, unknown FROM (
  SELECT 'deleted' AS status, count_if(deleted) AS members, count_if(deleted IS NULL) AS unknown FROM latest
  UNION ALL SELECT 'is_admin', count_if(is_admin), count_if(is_admin IS NULL) FROM latest
  UNION ALL SELECT 'is_owner', count_if(is_owner), count_if(is_owner IS NULL) FROM latest
  UNION ALL SELECT 'is_primary_owner', count_if(is_primary_owner), count_if(is_primary_owner IS NULL) FROM latest
  UNION ALL SELECT 'is_restricted', count_if(is_restricted), count_if(is_restricted IS NULL) FROM latest
  UNION ALL SELECT 'is_ultra_restricted', count_if(is_ultra_restricted), count_if(is_ultra_restricted IS NULL) FROM latest
  UNION ALL SELECT 'is_bot', count_if(is_bot), count_if(is_bot IS NULL) FROM latest
  UNION ALL SELECT 'is_email_confirmed', count_if(is_email_confirmed), count_if(is_email_confirmed IS NULL) FROM latest
)
"""


def timezone_offset_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Active human members per UTC offset, from each member's latest record."""
    latest = latest_per_id(identities(load_members(spark, root)), STATUS_ORDER)
    active = latest.where(
        ~F.coalesce(F.col("deleted"), F.lit(False))
        & ~F.coalesce(F.col("is_bot"), F.lit(False))
        & F.col("tz_offset").isNotNull()
    )
    return active.groupBy("tz_offset").agg(
        (F.first("tz_offset") / F.lit(3600.0)).alias("hours"), F.count(F.lit(1)).alias("members")
    ).select("tz_offset", "hours", "members")


TIMEZONE_OFFSET_HISTOGRAM_SQL = "WITH" + _LATEST_MEMBER_CTE + """
SELECT tz_offset, tz_offset / 3600.0 AS hours, count(*) AS members
FROM latest
WHERE deleted IS NOT TRUE AND is_bot IS NOT TRUE AND tz_offset IS NOT NULL
GROUP BY tz_offset
"""


def namesake_members(spark: SparkSession, root: str) -> DataFrame:
    """Handles held by two or more member ids, with the sorted ids."""
    handles = (
        identities(load_members(spark, root))
        .select(trimmed_handle("name").alias("handle"), "id")
        .where(F.col("handle").isNotNull() & (F.col("handle") != ""))
        .distinct()
    )
    return (
        handles.groupBy("handle")
        .agg(F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("id")).alias("member_ids"))
        .where(F.col("ids") >= 2)
    )


def unknown_authors(spark: SparkSession, root: str) -> DataFrame:
    """Ids that write, are replied to or react but are missing from the member list."""
    kept = load_kept(spark, root, require=("user", "parent_user_id", "reactions"))
    one, zero = F.lit(1), F.lit(0)
    wrote = kept.where(F.col("user").isNotNull()).select(F.col("user").alias("member_id"), one.alias("m"), zero.alias("p"), zero.alias("r"))
    parent = kept.where(F.col("parent_user_id").isNotNull()).select(
        F.col("parent_user_id").alias("member_id"), zero.alias("m"), one.alias("p"), zero.alias("r")
    )
    reacted = reaction_events(kept).where(F.col("msg_reactor").isNotNull()).select(
        F.col("msg_reactor").alias("member_id"), zero.alias("m"), zero.alias("p"), one.alias("r")
    )
    activity = wrote.unionByName(parent).unionByName(reacted).groupBy("member_id").agg(
        F.sum("m").cast("bigint").alias("messages"),
        F.sum("p").cast("bigint").alias("replied_to"),
        F.sum("r").cast("bigint").alias("reactions"),
    )
    known = load_members(spark, root).where(F.col("id").isNotNull()).select(F.col("id").alias("member_id")).distinct()
    return activity.join(known, "member_id", "left_anti")


UNKNOWN_AUTHORS_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
refs AS (
  SELECT "user" AS member_id, 1 AS m, 0 AS p, 0 AS r FROM kept WHERE "user" IS NOT NULL
  UNION ALL SELECT parent_user_id, 0, 1, 0 FROM kept WHERE parent_user_id IS NOT NULL
  UNION ALL SELECT msg_reactor, 0, 0, 1 FROM events WHERE msg_reactor IS NOT NULL
)
SELECT member_id, CAST(sum(m) AS BIGINT) AS messages, CAST(sum(p) AS BIGINT) AS replied_to,
       CAST(sum(r) AS BIGINT) AS reactions
FROM refs
WHERE member_id NOT IN (SELECT id FROM chat_members WHERE id IS NOT NULL)
GROUP BY member_id
"""


NAMESAKE_MEMBERS_SQL = """
WITH h AS (
  SELECT DISTINCT trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) ||
                  chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) ||
                  chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) ||
                  chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS handle, id
  FROM chat_members WHERE id IS NOT NULL AND id <> 'id'
)
SELECT handle, count(*) AS ids, list(id ORDER BY id) AS member_ids
FROM h WHERE handle IS NOT NULL AND handle <> '' GROUP BY handle HAVING count(*) >= 2
"""

MEMBER_PROFILES_SQL = """
SELECT id,
       struct_pack(id := id, name := name, real_name := real_name) AS identifiers,
       struct_pack(id := id, tz := tz, tz_label := tz_label, tz_offset := tz_offset) AS location,
       struct_pack(id := id, deleted := deleted, is_admin := is_admin, is_owner := is_owner,
                   is_primary_owner := is_primary_owner, is_restricted := is_restricted,
                   is_ultra_restricted := is_ultra_restricted, is_bot := is_bot,
                   is_email_confirmed := is_email_confirmed) AS status
FROM chat_members WHERE id IS NOT NULL
"""
