"""Archive search, repeated questions and unanswered alerts.  All messages written here are made up for the test."""

import datetime as dt
import itertools
import json
import os
import random

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from murmur.plans import search
from murmur.sources import tables
from murmur.streaming.alerts import unanswered_alerts, watch_threads
from murmur.streaming.sources import export_messages


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_search_matches_the_formula(spark, request, root):
    folder = request.getfixturevalue(root)
    assert_same(search.archive_search(spark, folder), duck(folder), search.ARCHIVE_SEARCH_SQL)


def test_a_saved_index_answers_without_the_messages(spark, data_root, tmp_path):
    rows = [("m1", "a", "Docker ports: docker!"), ("m2", "a", "a port"), ("m3", "b", None), ("m4", "b", "the and"), ("m5", "b", "ships reach the port")]
    messages = spark.createDataFrame(rows, "client_msg_id string, channel_name string, text string").persist()
    index = str(tmp_path / "index")
    search.build_index(messages, tables.lemma_forms(spark, data_root), tables.stop_terms(spark, data_root), index, folders=4)
    messages.unpersist()
    found = search.search(spark, index, "port DOCKER port the").collect()
    assert [(r.rank, r.client_msg_id) for r in found] == [(1, "m1"), (2, "m2"), (3, "m5")]
    assert search.search(spark, index, "docker ports").collect() == found
    assert search.search(spark, index, "the zebra").collect() == search.search(spark, index, "").collect() == []
    plan = spark._jvm.PythonSQLUtils.explainString(search.search(spark, index, "docker")._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(lemma,docker)" in plan


def message(user, ts, parent=None, thread=None, **more):
    return {k: v for k, v in {"user": user, "ts": ts, "parent_user_id": parent, "thread_ts": thread, "text": "x", **more}.items() if v}


DAY = 1643587200  # 2022-01-31 00:00:00 UTC
FILES = {
    "a/2022-01-31.json": [message("U1", f"{DAY}.000001"), message("U2", f"{DAY}.000002"), message("U3", f"{DAY + 50}.5"), {}],
    "a/2022-02-01.json": [
        message("U1", f"{DAY + 60}.1", "U1", f"{DAY}.000001"),  # answers its own message only
        message("U9", f"{DAY + 60}.2", "U2", f"{DAY}.000002"),
        message("U9", f"{DAY + 50 + 86401}.2", "U3", f"{DAY + 50}.5"),  # a second too late
        message("U4", "abc"), message(None, f"{DAY}.7"), message("U5", f"{DAY}.8", subtype="channel_join"),
    ],
    "007/2022-02-02.json": [message("U1", f"{DAY}.000001"), message("U1", f"{DAY}.000001"), message("U6", f"{DAY + 3 * 86400}.1")],
}
MODIFIED = DAY + 2 * 86400


@pytest.mark.parametrize("order", [[[0, 1, 2]], [[0], [1], [2]], [[2], [1], [0]]])
def test_alerts_do_not_depend_on_how_files_arrive(spark, tmp_path, order):
    names = list(FILES)
    for wave in order:
        for name in (names[i] for i in wave):
            path = tmp_path / "export" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(json.dumps(FILES[name]))
            os.utime(path, (MODIFIED, MODIFIED))
        for _ in range(2):  # a restart without new files changes nothing
            watch_threads(export_messages(spark, str(tmp_path / "export")), str(tmp_path / "out"))
    at = dt.datetime(2022, 2, 1)
    assert {tuple(r) for r in unanswered_alerts(spark, str(tmp_path / "out")).collect()} == {
        ("a", f"{DAY}.000001", "U1", at), ("a", f"{DAY + 50}.5", "U3", at + dt.timedelta(seconds=50)), ("007", f"{DAY}.000001", "U1", at)
    }


def test_a_late_reply_withdraws_an_alert(spark, tmp_path):
    folder = tmp_path / "export" / "a"
    folder.mkdir(parents=True)
    waves = [[message("U1", f"{DAY}.000001")], [message("U2", f"{DAY + 5}.000001", "U1", f"{DAY}.000001")]]
    left = []
    for n, wave in enumerate(waves):
        (folder / f"2022-02-0{n + 1}.json").write_text(json.dumps(wave))
        watch_threads(export_messages(spark, str(tmp_path / "export")), str(tmp_path / "out"))
        left.append(unanswered_alerts(spark, str(tmp_path / "out")).count())
    assert left == [1, 0]
