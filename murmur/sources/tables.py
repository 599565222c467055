"""Parquet tables of a workspace, one file or folder per table under a root.

A root folder holds ``chat_messages``, ``chat_members``, ``lemma_forms`` and
``stop_terms`` as ``<root>/<name>.parquet``.  ``chat_messages`` carries the
message fields of the fixed schema plus the path parts of the daily file each
row came from (``channel_name``, ``file_name``) and the file's modification
time.  Reads are lazy, so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "chat_messages"
MEMBERS = "chat_members"
REACTION_EVENTS = "chat_reaction_events"
LEMMAS = "lemma_forms"
STOP_TERMS = "stop_terms"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the workspace (also used to read a clean table back)."""
    return spark.read.parquet(table_path(root, name))


def chat_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES)


def chat_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MEMBERS)


def lemma_forms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEMMAS)


def stop_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STOP_TERMS)
