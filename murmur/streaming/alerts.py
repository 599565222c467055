"""Alerts for root messages that nobody else answered within a day.

The job reads message rows as a stream and keeps one table of threads.  What a
thread needs to be judged is small and can be merged in any order: its roots'
authors, and the least and greatest id among those who replied in time.  If
these two differ, every author has an answer; if not, all but that one member.
So late roots raise alerts, late replies withdraw them, and neither the order
of files nor their split into batches matters.

The table lies in folders by the root's month.  A micro-batch reads the months
that it touches, merges its rows into them and writes those months anew under
its batch id; readers take each month's latest.  A batch that is run again after a
failure writes the same folders again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from murmur.functions.time import epoch_seconds, utc_month
from murmur.operators.messages import is_root, kept_messages

ANSWER_WITHIN = 24 * 60 * 60

THREADS = "channel_name string, ts string, authors array<string>, least string, greatest string, month string, batch bigint"
PROGRESS = "file_modified timestamp"


def thread_evidence(messages: DataFrame, within: int = ANSWER_WITHIN) -> DataFrame:
    """``(channel_name, ts, authors, least, greatest, month)`` per thread of the rows given; ``ts`` is the root's.

    Rows without an author or a time, and replies that came too late, tell nothing.
    """
    kept = kept_messages(messages).where(F.col("user").isNotNull()).withColumn("time", epoch_seconds("ts")).where("time IS NOT NULL")
    ts = F.when(is_root(), F.col("ts")).otherwise(F.col("thread_ts"))
    rows = kept.select(
        "channel_name", ts.alias("ts"), epoch_seconds(ts).alias("root_time"), "time",
        F.when(is_root(), F.col("user")).alias("author"), F.when(~is_root(), F.col("user")).alias("answerer"),
    ).where((F.col("time") - F.col("root_time") <= within))
    month = utc_month(F.timestamp_seconds("root_time"))
    return rows.groupBy("channel_name", "ts", month.alias("month")).agg(
        F.collect_set("author").alias("authors"), F.min("answerer").alias("least"), F.max("answerer").alias("greatest")
    )


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("channel_name", "ts", "month").agg(
        F.array_distinct(F.flatten(F.collect_list("authors"))).alias("authors"), F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )


def _latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Each month's threads as its latest batch, of those below ``before``, left them; nothing if there is no table yet."""
    try:
        rows = spark.read.schema(THREADS).parquet(table)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    latest = rows.groupBy("month").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["month", "batch"], "left_semi")


def watch_threads(source: DataFrame, base: str, trigger_once: bool = True) -> None:
    """Merges a stream of message rows into the table of threads under ``base``, from where it last stopped.

    By default the job ends once all files that have arrived are merged;
    otherwise it looks for new ones every minute.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        new = thread_evidence(batch.observe(seen, F.max("file_modified").alias("file_modified"))).persist()
        old = _latest(spark, f"{base}/threads", batch_id)
        columns = ["channel_name", "ts", "month", "authors", "least", "greatest"]
        parts = new.select(*columns)
        if old is not None:
            parts = parts.unionByName(old.join(new.select("month").distinct(), "month", "left_semi").select(*columns))
        merged = _merge(parts).withColumn("batch", F.lit(batch_id)).hint("rebalance", "month")
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month", "batch").parquet(f"{base}/threads")
        latest = spark.createDataFrame([(seen.get["file_modified"],)], PROGRESS)
        latest.write.mode("overwrite").parquet(f"{base}/progress/batch={batch_id}")
        new.unpersist()

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()


def unanswered_alerts(spark: SparkSession, base: str, within: int = ANSWER_WITHIN) -> DataFrame:
    """``(channel_name, ts, user, alert_at)`` of the roots that are unanswered ``within`` seconds by the latest file read."""
    now = spark.read.schema(PROGRESS).parquet(f"{base}/progress").agg(F.max("file_modified"))
    roots = _latest(spark, f"{base}/threads").select("channel_name", "ts", F.explode("authors").alias("user"), "least", "greatest")
    alone = F.col("least").isNull() | ((F.col("least") == F.col("greatest")) & (F.col("least") == F.col("user")))
    due = roots.where(alone).withColumn("alert_at", F.timestamp_seconds(epoch_seconds("ts") + within))
    return due.where(F.col("alert_at") <= now.scalar()).select("channel_name", "ts", "user", "alert_at")
