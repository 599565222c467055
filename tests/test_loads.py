"""Loads: partition replacement, reruns, empty months, merges in any batch order."""

import os
import tempfile

from pyspark.sql import functions as F


def _lake():
    return tempfile.mkdtemp(prefix="murmur-lake-")


def test_dashboard_writes_all_eight_datasets(spark, data_root):
    from murmur.plans import dashboard

    out = tempfile.mkdtemp(prefix="murmur-dash-")
    paths = dashboard.build_dashboard(spark, data_root, out)
    assert set(paths) == set(dashboard.DATASETS)
    counts = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    assert counts["top_reactions"] == 10 and counts["top_terms"] == 200
    assert counts["activity"] > 0 and counts["top_timezones"] > 0
    series = {r.series for r in spark.read.parquet(paths["activity"]).select("series").distinct().collect()}
    assert series == {"messages_daily", "thread_replies_daily"}


def test_dashboard_reads_text_for_terms_only(spark, data_root):
    from murmur.plans import dashboard

    for name, frame in dashboard.dashboard_frames(spark, data_root).items():
        scanned = frame._jdf.queryExecution().executedPlan().toString()
        assert name == "top_terms" or "text:string" not in scanned, name
