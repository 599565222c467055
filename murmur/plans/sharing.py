"""A copy of the workspace that can be shared: members appear under pseudonyms everywhere.

A pseudonym is a keyed hash (HMAC-SHA256) of the member's id, so it is the same
in every column, table and run with that key, and nobody without the key can
tell or test whose it is.  Counts, threads and networks stay the same.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import new_run_dir, use_utc
from murmur.sources import tables
from murmur.sources.lake import write_snapshot

MENTION = r"<@([A-Z0-9]+)(?:\|[^>]*)?>"
MAIL_LINK = r"<mailto:[^>]*>"
# Member fields that could tell who someone is.
PERSONAL_FIELDS = ("name", "real_name", "profile")
LENGTH = 32

SHARED_COLUMNS = (
    "channel_name", "file_name", "client_msg_id", "ts", "thread_ts", "subtype", "user", "parent_user_id", "text", "reactions",
)


def pseudonym(member: Column, key: bytes, length: int = LENGTH) -> Column:
    """``length`` upper-case letters and digits that stand for a member id; null stays null."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, member.cast("binary")), 256))), 256)
    return F.upper(F.substring(digest, 1, length))


def hide_members(text: Column, key: bytes, length: int = LENGTH) -> Column:
    """The text with each mention under its pseudonym, without label, and without mail links."""
    between, ids = F.split(text, MENTION, -1), F.regexp_extract_all(text, F.lit(MENTION), 1)
    mention = lambda i: F.when(i.isNull(), F.lit("")).otherwise(F.concat(F.lit("<@"), pseudonym(i, key, length), F.lit(">")))
    joined = F.array_join(F.zip_with(between, ids, lambda part, i: F.concat(part, mention(i))), "")
    return F.regexp_replace(F.when(text.rlike(MENTION), joined).otherwise(text), MAIL_LINK, "")


def share_messages(messages: DataFrame, key: bytes, length: int = LENGTH) -> DataFrame:
    """Every message row with its members under pseudonyms; all other columns are copied."""
    hidden = lambda c: pseudonym(c, key, length)
    users = lambda r: r.withField("users", F.transform(r["users"], hidden))
    return messages.withColumns({
        "user": hidden(F.col("user")), "parent_user_id": hidden(F.col("parent_user_id")), "text": hide_members(F.col("text"), key, length),
        "edited": F.when(F.col("edited").isNotNull(), F.col("edited").withField("user", hidden(F.col("edited.user")))),
        "reactions": F.transform("reactions", lambda r: F.when(r.isNotNull(), users(r))),
    })


def member_ids(messages: DataFrame, members: DataFrame) -> DataFrame:
    """``(id)``: every distinct member id of both tables, mentions included."""
    reactors = F.flatten(F.transform("reactions", lambda r: F.coalesce(r["users"], F.array().cast("array<string>"))))
    found = F.concat(
        F.array("user", "parent_user_id", "edited.user"),
        *(F.coalesce(a, F.array().cast("array<string>")) for a in (reactors, F.regexp_extract_all("text", F.lit(MENTION), 1))),
    )
    return messages.select(F.explode(found).alias("id")).union(members.select("id")).where("id IS NOT NULL").distinct()


def check_pseudonyms(ids: DataFrame, key: bytes, length: int = LENGTH) -> None:
    """Raises ``ValueError`` if two ids have one pseudonym, or if one is an id itself."""
    given = ids.select(pseudonym(F.col("id"), key, length).alias("name"))
    names = given.union(ids.join(given, F.col("id") == F.col("name"), "left_semi").select("id"))
    if not names.groupBy("name").count().where("count > 1").isEmpty():
        raise ValueError("pseudonyms clash with each other or with member ids; choose another key or longer ones")


def share_export(messages: DataFrame, members: DataFrame, target: str, key: bytes, length: int = LENGTH) -> None:
    """Writes ``messages`` and ``members`` to ``target`` under the same pseudonyms; the key goes into neither.

    Members lose their names, handles and profile.  Nothing is written if
    pseudonyms clash.
    """
    check_pseudonyms(member_ids(messages, members), key, length)
    write_snapshot(share_messages(messages, key, length), f"{target}/messages")
    hidden = members.drop(*PERSONAL_FIELDS).withColumn("id", pseudonym(F.col("id"), key, length))
    write_snapshot(hidden, f"{target}/members")


def shareable_export(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Shares the workspace's tables under ``key``, by default a new random one, and returns the messages written."""
    use_utc(spark)
    target = new_run_dir(spark, "shared")
    share_export(tables.chat_messages(spark, root), tables.chat_members(spark, root), target, key or secrets.token_bytes(32))
    return spark.read.parquet(f"{target}/messages").select(*SHARED_COLUMNS)
