"""Member list cleaning, topic subsets and the latest record per member.

The export is dirty: stray header rows (``id`` = ``"id"``), all-null bracket
lines, exact repeats and later versions of the same member (larger
``updated``).  Cleaning keeps repeats; reports that need one row per member
pick the latest record with an explicit tie rule, computed as a grouped
``max`` over a struct so the work is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import UNICODE_WHITESPACE
from murmur.schemas import (
    USER_DROPPED_FIELDS,
    USER_FIELDS,
    USER_IDENTITY_FIELDS,
    USER_LOCATION_FIELDS,
    USER_STATUS_FIELDS,
)

HEADER_ID = "id"


def clean_users(users: DataFrame) -> DataFrame:
    """Drop nested and display-only fields and rows without an id."""
    return users.drop(*[c for c in USER_DROPPED_FIELDS if c in users.columns]).where(F.col("id").isNotNull())


def drop_blank_users(users: DataFrame, fields: Sequence[str] = ("name", "real_name", "tz", "tz_label")) -> DataFrame:
    """Keep rows where none of ``fields`` is the empty string; null is kept.

    Only text fields are tested, so booleans are never compared with text.
    """
    cond = F.lit(True)
    for c in fields:
        cond = cond & ~F.col(c).eqNullSafe("")
    return users.where(cond)


def identities(users: DataFrame) -> DataFrame:
    """Identity rows: id not null and not the header value."""
    return users.where(F.col("id").isNotNull() & (F.col("id") != HEADER_ID))


def user_subsets(users: DataFrame) -> dict[str, DataFrame]:
    """Identity, location and status subsets, each keyed by ``id``."""
    return {
        "users_identity": users.select("id", *USER_IDENTITY_FIELDS),
        "users_location": users.select("id", *USER_LOCATION_FIELDS),
        "users_status": users.select("id", *USER_STATUS_FIELDS),
    }


def nest_user_profile(users: DataFrame) -> DataFrame:
    """Group each member into identifiers, location and status records.

    Missing values stay typed nulls.
    """
    return users.select(
        "id",
        F.struct("id", *USER_IDENTITY_FIELDS).alias("identifiers"),
        F.struct("id", *USER_LOCATION_FIELDS).alias("location"),
        F.struct("id", *USER_STATUS_FIELDS).alias("status"),
    )


def latest_per_id(users: DataFrame, order: Sequence[Column | str], columns: Sequence[str] = USER_FIELDS) -> DataFrame:
    """One row per id: the row greatest by ``order`` (nulls lowest), then by all columns.

    Implemented as ``max(struct(order..., columns...))`` per id, which Spark
    aggregates partially before the shuffle, so a member with many rows never
    lands whole in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in columns if c != "id"]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    return users.groupBy("id").agg(F.max(packed).alias("_m")).select("id", *[F.col(f"_m.{c}").alias(c) for c in payload])


def member_labels(users: DataFrame) -> DataFrame:
    """The label of each id: the least name among its identity rows."""
    return identities(users).groupBy("id").agg(F.min("name").alias("label"))


def member_offsets(users: DataFrame) -> DataFrame:
    """Each id's ``tz_offset`` from its latest identity row (ties: greatest offset)."""
    return latest_per_id(identities(users), ["updated", "tz_offset"], ["id", "tz_offset"])


def trimmed_handle(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))
