"""Streaming readers of landed message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.sources.json_export import FULL_MESSAGE_SCHEMA

# A landed table of message rows: the message fields plus the daily file's
# channel folder, file name and modification time.
LANDED_SCHEMA = T.StructType(
    FULL_MESSAGE_SCHEMA.fields
    + [
        T.StructField("channel_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
    ]
)


def landed_messages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of message rows as they land, oldest file first."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def export_messages(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream daily JSON files ``<root>/<channel>/<yyyy-MM-dd>.json`` as they arrive.

    Each file is one JSON array read whole; ``channel_name``, ``file_name``
    and ``file_modified`` come from the file's metadata.
    """
    reader = spark.readStream.schema(FULL_MESSAGE_SCHEMA).option("multiLine", True).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(f"{root.rstrip('/')}/*")
    path = F.col("_metadata.file_path")
    return df.select(
        *FULL_MESSAGE_SCHEMA.fieldNames(),
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("channel_name"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )
