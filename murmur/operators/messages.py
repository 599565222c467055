"""Message filtering, projection and the root / reply split.

A *kept* message is a row that is not an empty record (every message field
null: a truncated file) and whose subtype is not a system event.  Ordinary
messages have a null subtype, so the subtype filter must keep nulls
explicitly.  Repeated rows are not removed: the export has no key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import clean_text
from murmur.functions.time import epoch_seconds, epoch_to_string
from murmur.schemas import FILE_COLUMNS, MESSAGES_COLUMNS, ROOT_MESSAGES_COLUMNS

# Subtypes that are system events, not conversation: broadcast copies of
# thread replies and join notices.
EXCLUDED_SUBTYPES = ("thread_broadcast", "channel_join")


def payload_columns(df: DataFrame) -> list[str]:
    """The message fields of a frame: every column except the file columns."""
    return [c for c in df.columns if c not in FILE_COLUMNS and c != "month"]


def has_payload(df: DataFrame) -> Column:
    """True when at least one message field is non-null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in payload_columns(df)])


def drop_empty_records(df: DataFrame) -> DataFrame:
    """Drop rows in which every message field is null (truncated files)."""
    return df.where(has_payload(df))


def drop_system_messages(df: DataFrame, excluded: Sequence[str] = EXCLUDED_SUBTYPES) -> DataFrame:
    """Drop system subtypes; a null subtype (an ordinary message) is kept."""
    return df.where(F.col("subtype").isNull() | ~F.col("subtype").isin(*excluded))


def kept_messages(
    df: DataFrame, excluded: Sequence[str] = EXCLUDED_SUBTYPES, require: Sequence[str] | None = None
) -> DataFrame:
    """Rows that count as messages: not empty records and not system subtypes.

    ``require`` is for callers that only use rows in which at least one of
    those message fields is set (a reply edge needs ``parent_user_id``, a
    reaction row needs ``reactions``).  Such a row is never an empty record,
    so the emptiness test becomes a test of those fields alone and the scan
    reads only the columns the caller uses, not the whole row with its text.
    """
    if require:
        present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in require])
        return drop_system_messages(df.where(present), excluded)
    return drop_system_messages(drop_empty_records(df), excluded)


def with_time(df: DataFrame, source: str = "ts", name: str = "time") -> DataFrame:
    """Add the whole-second UTC timestamp of an epoch column (null if malformed)."""
    return df.withColumn(name, F.timestamp_seconds(epoch_seconds(source)))


def with_month_from_file(df: DataFrame) -> DataFrame:
    """Add ``month`` (``yyyy-MM``): the batch unit, taken from the file name."""
    return df.withColumn("month", F.substring("file_name", 1, 7))


def tag_channel(df: DataFrame, channel: str) -> DataFrame:
    """Set ``channel_name`` to a fixed channel."""
    return df.withColumn("channel_name", F.lit(channel))


def project_messages(df: DataFrame) -> DataFrame:
    """The cleaned messages table: text cleaned, columns of the messages table."""
    if "month" not in df.columns:
        df = with_month_from_file(df)
    return df.withColumn("text", clean_text("text")).select(*MESSAGES_COLUMNS)


def is_root() -> Column:
    """Only ``parent_user_id`` decides: a message with ``thread_ts`` but no parent is a root."""
    return F.col("parent_user_id").isNull()


def root_messages(messages: DataFrame) -> DataFrame:
    """Roots of the messages table, ``ts`` formatted, thread columns dropped."""
    return (
        messages.where(is_root())
        .withColumn("ts", epoch_to_string("ts"))
        .select(*ROOT_MESSAGES_COLUMNS)
    )


def thread_replies(messages: DataFrame) -> DataFrame:
    """Replies of the messages table, ``ts`` and ``thread_ts`` formatted."""
    return (
        messages.where(~is_root())
        .withColumn("ts", epoch_to_string("ts"))
        .withColumn("thread_ts", epoch_to_string("thread_ts"))
        .select(*MESSAGES_COLUMNS)
    )
