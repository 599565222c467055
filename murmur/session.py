"""Session settings the engine relies on, and the shared folder it writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Message times are epoch seconds; days, months and formatted times are
    defined in UTC, so every report sets the zone before it builds its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when the session has none, fall back
    to the warehouse folder, which a cluster also places on shared storage,
    and register that as the checkpoint folder so ``checkpoint()`` works.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_murmur_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder, unique to one run of ``job``."""
    return f"{shared_dir(spark)}/murmur/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once, write it as a Parquet table in the shared folder, and read it back.

    The result no longer depends on its lineage: later plans read the
    written files, a lost executor does not recompute the inputs, and no
    cache stays pinned in executor memory after the call.
    """
    path = new_run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """As ``materialize``, for use within a ``with`` block, at whose end the written copy is deleted."""
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
