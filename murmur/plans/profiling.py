"""Profiling of the raw export: distinct values, empty columns, date ranges, shapes, schemas, times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.time import epoch_to_string, epoch_to_timestamp
from murmur.operators.messages import drop_empty_records, is_root, with_time
from murmur.plans.common import KEPT_CTE, load_kept
from murmur.schemas import MESSAGES_COLUMNS, ROOT_MESSAGES_COLUMNS
from murmur.session import new_run_dir, use_utc
from murmur.sources import tables
from murmur.sources.json_export import read_json_inferred as read_inferred


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values, null included, of subtype, type and reaction names, with row counts."""
    use_utc(spark)
    raw = tables.chat_messages(spark, root)
    subtype = raw.groupBy(F.col("subtype").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    mtype = raw.groupBy(F.col("type").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    names = (
        raw.select(F.explode("reactions").alias("r"))
        .groupBy(F.col("r.name").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        subtype.select(F.lit("subtype").alias("column_name"), "value", "rows")
        .unionByName(mtype.select(F.lit("type").alias("column_name"), "value", "rows"))
        .unionByName(names.select(F.lit("reaction_name").alias("column_name"), "value", "rows"))
    )


DISTINCT_VALUES_SQL = """
SELECT 'subtype' AS column_name, subtype AS value, count(*) AS rows FROM chat_messages GROUP BY 2
UNION ALL SELECT 'type', type, count(*) FROM chat_messages GROUP BY 2
UNION ALL SELECT 'reaction_name', r.name, count(*) FROM (SELECT unnest(reactions) AS r FROM chat_messages) GROUP BY 2
"""


def null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name)`` for every top-level column with no non-null value.

    One aggregate counts the non-null values of every column in a single
    scan; the counts are then unpivoted and the zeros kept.  An empty table
    lists every column.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "n")
    return long.where(F.col("n") == 0).select(F.lit(table_name).alias("table_name"), "column_name")


def all_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the message and member tables that hold no value."""
    use_utc(spark)
    return null_columns(tables.chat_messages(spark, root), "chat_messages").unionByName(
        null_columns(tables.chat_members(spark, root), "chat_members")
    )


def export_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, files and months of each channel's export, from file names."""
    use_utc(spark)
    files = tables.chat_messages(spark, root).select("channel_name", "file_name").distinct()
    day = F.regexp_replace("file_name", r"\.json$", "")
    return files.groupBy("channel_name").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.substring("file_name", 1, 7)).alias("months"),
    )


EXPORT_DATE_RANGE_SQL = r"""
SELECT channel_name, min(regexp_replace(file_name, '\.json$', '')) AS first_day,
       max(regexp_replace(file_name, '\.json$', '')) AS last_day,
       count(DISTINCT file_name) AS files, count(DISTINCT substr(file_name, 1, 7)) AS months
FROM chat_messages GROUP BY channel_name
"""


def message_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the messages, root messages and thread replies tables."""
    kept = load_kept(spark, root)
    counts = kept.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_root()).alias("roots"))
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("messages").alias("table_name"), F.col("all").alias("rows"), F.lit(len(MESSAGES_COLUMNS)).alias("columns")),
                F.struct(F.lit("root_messages").alias("table_name"), F.col("roots").alias("rows"), F.lit(len(ROOT_MESSAGES_COLUMNS)).alias("columns")),
                F.struct(F.lit("thread_replies").alias("table_name"), (F.col("all") - F.col("roots")).alias("rows"), F.lit(len(MESSAGES_COLUMNS)).alias("columns")),
            )
        ).alias("s")
    ).select("s.table_name", "s.rows", "s.columns")


MESSAGE_TABLE_SHAPE_SQL = "WITH" + KEPT_CTE + """
SELECT 'messages' AS table_name, count(*) AS rows, 9 AS columns FROM kept
UNION ALL SELECT 'root_messages', count(*), 7 FROM kept WHERE parent_user_id IS NULL
UNION ALL SELECT 'thread_replies', count(*), 9 FROM kept WHERE parent_user_id IS NOT NULL
"""


def message_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Message epochs as whole-second UTC timestamps and ``yyyy-MM-dd HH:mm:ss`` text."""
    use_utc(spark)
    raw = tables.chat_messages(spark, root)
    return raw.select(
        "client_msg_id",
        "ts",
        epoch_to_timestamp("ts").alias("ts_time"),
        epoch_to_string("ts").alias("ts_text"),
        epoch_to_timestamp("thread_ts").alias("thread_time"),
    )


MESSAGE_TIMESTAMPS_SQL = r"""
WITH t AS (
  SELECT client_msg_id, ts,
    CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN make_timestamp(CAST(floor(TRY_CAST(ts AS DECIMAL(38,12))) AS BIGINT) * 1000000) END AS ts_time,
    CASE WHEN regexp_full_match(thread_ts, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN make_timestamp(CAST(floor(TRY_CAST(thread_ts AS DECIMAL(38,12))) AS BIGINT) * 1000000) END AS thread_time
  FROM chat_messages
)
SELECT client_msg_id, ts, ts_time, strftime(ts_time, '%Y-%m-%d %H:%M:%S') AS ts_text, thread_time FROM t
"""


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed on a later day than their message time, by channel, file month and days late."""
    use_utc(spark)
    rows = with_time(drop_empty_records(tables.chat_messages(spark, root))).where(F.col("time").isNotNull())
    file_day = F.to_date(F.try_to_timestamp(F.regexp_replace("file_name", r"\.json$", ""), F.lit("yyyy-MM-dd")))
    late = rows.select(
        "channel_name",
        F.substring("file_name", 1, 7).alias("file_month"),
        F.date_diff(file_day, F.to_date("time")).cast("int").alias("lateness_days"),
        F.date_format("time", "yyyy-MM").alias("time_month"),
    ).where(F.col("lateness_days") > 0)
    return late.groupBy("channel_name", "file_month", "lateness_days").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("time_month") != F.col("file_month")).alias("cross_month"),
    )


LATE_MESSAGE_REPORT_SQL = r"""
WITH rows AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN make_timestamp(CAST(floor(TRY_CAST(ts AS DECIMAL(38,12))) AS BIGINT) * 1000000) END AS time
  FROM chat_messages
  WHERE COALESCE(client_msg_id, parent_user_id, text, type, subtype, "user", ts, thread_ts,
                 CAST(reply_count AS VARCHAR), CAST(reactions AS VARCHAR), bot_id, CAST(edited AS VARCHAR)) IS NOT NULL
),
l AS (
  SELECT channel_name, substr(file_name, 1, 7) AS file_month,
         CAST(date_diff('day', CAST(time AS DATE), CAST(replace(file_name, '.json', '') AS DATE)) AS INTEGER) AS lateness_days,
         strftime(time, '%Y-%m') AS tm
  FROM rows WHERE time IS NOT NULL
)
SELECT channel_name, file_month, lateness_days, count(*) AS rows, count(*) FILTER (WHERE tm <> file_month) AS cross_month
FROM l WHERE lateness_days > 0 GROUP BY 1, 2, 3
"""


# A chat web link: '<http' or '<https', '://', then the host up to '/', '|', '>' or ':'.
LINK_HOST_PATTERN = r"<https?://([^/|>:]*)"


def link_domains(spark: SparkSession, root: str) -> DataFrame:
    """Web hosts linked in message text: link occurrences and distinct messages per host."""
    kept = load_kept(spark, root, require=("text",))
    hosts = kept.select(
        "channel_name", "ts", "user", F.explode(F.regexp_extract_all("text", F.lit(LINK_HOST_PATTERN), 1)).alias("host")
    ).withColumn("host", F.lower("host"))
    per_message = hosts.groupBy("host", "channel_name", "ts", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("host").agg(F.sum("n").cast("bigint").alias("links"), F.count(F.lit(1)).alias("messages"))


LINK_DOMAINS_SQL = "WITH" + KEPT_CTE + r""",
h AS (SELECT channel_name, ts, "user" AS u, lower(unnest(regexp_extract_all(text, '<https?://([^/|>:]*)', 1))) AS host
      FROM kept WHERE text IS NOT NULL)
SELECT host, count(*) AS links, count(DISTINCT (channel_name, ts, u)) AS messages FROM h GROUP BY host
"""


def schema_fields(df: DataFrame) -> list[tuple[str, str, bool]]:
    """``(field, type, nullable)`` of every top-level field of a frame's schema."""
    return [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]


def read_json_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Write both exports as raw JSON records, read them back without a schema, report what Spark finds.

    The inferred schema is metadata of bounded size; only it passes through
    the driver.
    """
    use_utc(spark)
    zone = new_run_dir(spark, "json")
    fields = []
    for name, df in (("chat_messages", tables.chat_messages(spark, root)), ("chat_members", tables.chat_members(spark, root))):
        path = f"{zone}/{name}"
        df.write.mode("overwrite").json(path)
        inferred = read_inferred(spark, path)
        fields += [(name, i, *f) for i, f in enumerate(schema_fields(inferred))]
    return spark.createDataFrame(fields, "table_name string, position int, field string, type string, nullable boolean")


ALL_NULL_COLUMNS_SQL = """
WITH m AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM chat_messages) ON COLUMNS(*) INTO NAME column_name VALUE n),
u AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM chat_members) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT 'chat_messages' AS table_name, column_name FROM m WHERE n = 0
UNION ALL SELECT 'chat_members', column_name FROM u WHERE n = 0
"""
