"""Streaming jobs: exactly-once table ingestion, late-aware daily counts, running emoji totals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.messages import kept_messages, with_month_from_file, with_time
from murmur.operators.reactions import reaction_events
from murmur.plans.loads import message_tables

# A row counts towards its UTC day only if its file was written at most this
# long after the day started (the day itself plus two days).
ARRIVAL_HORIZON = "72 hours"

PUBLISHED = "channel_name string, date string, messages bigint, through string"


def _run(query, timeout: float | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def ingest_tables(source: DataFrame, lake: str, checkpoints: str, trigger_once: bool = True) -> None:
    """Write the four message tables from a stream of message rows, exactly once.

    Each table is a Parquet file sink partitioned by ``channel_name`` and
    ``month`` with its own checkpoint; the sink's commit log makes every
    file's rows appear once even when the job is stopped and restarted.
    The month comes from the file name, so a late row lands in its file's month.
    """
    kept = with_month_from_file(kept_messages(source))
    queries = []
    for name, df in message_tables(kept).items():
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoints}/{name}")
            .partitionBy("channel_name", "month")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(f"{lake}/{name}"))
    for q in queries:
        _run(q)


def _upsert_by_batch(out: str):
    """foreachBatch sink: each micro-batch's updated rows go to their own batch folder.

    Re-running a batch after a failure overwrites its folder, so replays
    never duplicate rows; readers take each key's row from its latest batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id:012d}")

    return write


def read_upserts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current table of a batch-upserted output: each key's row from its latest batch."""
    rows = spark.read.parquet(out)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("m"))
    return latest.select(*keys, *[F.col(f"m.{c}").alias(c) for c in values])


def daily_counts(source: DataFrame, out: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Count messages per (channel, UTC day), ignoring rows filed too late.

    A row counts only if its file was modified within ``ARRIVAL_HORIZON`` of
    the start of its day; rows without a time are dropped.  Every micro-batch
    writes the counts of its own rows under its batch id, so files may come in
    any order and a replay replaces what it wrote.  ``publish_days`` adds them up.
    """
    kept = with_time(kept_messages(source)).where(F.col("time").isNotNull())
    timely = kept.where(F.col("file_modified") < F.date_trunc("day", "time") + F.expr(f"INTERVAL {ARRIVAL_HORIZON}"))
    rows = timely.select("channel_name", F.date_format("time", "yyyy-MM-dd").alias("date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("channel_name", "date").agg(F.count(F.lit(1)).alias("messages"))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id:012d}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    _run(writer.start())


def publish_days(spark: SparkSession, out: str, through: str) -> DataFrame:
    """Publish each day's final count, once, and return all published days.

    ``through`` (``yyyy-MM-dd HH:mm:ss``, UTC) says that every file modified
    before it has been counted.  Days whose arrival horizon ended by then, and
    that no earlier call published, are added; a repeated call changes nothing.
    """
    published = f"{out}/published"
    try:
        last = spark.read.schema(PUBLISHED).parquet(published).agg(F.max("through")).first()[0]
    except AnalysisException:  # nothing has been published
        last = None
    closed = F.date_format(F.to_timestamp("date") + F.expr(f"INTERVAL {ARRIVAL_HORIZON}"), "yyyy-MM-dd HH:mm:ss")
    if last is None or last < through:
        counts = spark.read.parquet(f"{out}/counts").groupBy("channel_name", "date").agg(F.sum("messages").alias("messages"))
        days = counts.where((closed <= through) & (closed > (last or "")))
        # The row without a day remembers the call when no day was due.
        mark = spark.createDataFrame([(None, None, None, through)], PUBLISHED)
        days.withColumn("through", F.lit(through)).unionByName(mark).coalesce(1).write.mode("append").parquet(published)
    return spark.read.schema(PUBLISHED).parquet(published).where("date IS NOT NULL").drop("through")


def emoji_totals(source: DataFrame, out: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Maintain running reaction totals per emoji as message files arrive."""
    events = reaction_events(kept_messages(source)).where(F.col("name").isNotNull())
    totals = events.groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_by_batch(out))
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    _run(writer.start())
