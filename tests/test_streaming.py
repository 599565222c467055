"""Streaming jobs over small landed files written by the test, in two waves with a restart between.

All messages below are made up for the test.
"""

import datetime as dt
import tempfile
from murmur.streaming import jobs
from murmur.streaming.sources import LANDED_SCHEMA, landed_messages

UTC = dt.timezone.utc


def _row(mid, user, ts, file_name, modified, parent=None, reactions=None, subtype=None, text="hello there"):
    return {
        "client_msg_id": mid, "parent_user_id": parent, "text": text, "type": "message", "subtype": subtype,
        "user": user, "ts": ts, "thread_ts": None, "reply_count": None, "reactions": reactions,
        "bot_id": None, "edited": None, "channel_name": "general", "file_name": file_name,
        "file_modified": modified,
    }


def _waves(spark):
    day1 = dt.datetime(2022, 1, 31, 23, 0, tzinfo=UTC)
    wave1 = [
        _row("m1", "U1", "1643670000.000001", "2022-01-31.json", day1, reactions=[(2, "+1", ["U2", "U3"])]),
        _row("m2", "U2", "1643670100.000001", "2022-01-31.json", day1, subtype="channel_join"),
        _row("m3", "U3", "1643670200.000001", "2022-01-31.json", day1, reactions=[(1, "eyes", ["U1"])]),
    ]
    # A late row for 2022-01-31 filed more than two days after its day ended, and a row for 2022-02-01.
    late = dt.datetime(2022, 2, 3, 1, 0, tzinfo=UTC)
    wave2 = [
        _row("m4", "U1", "1643671000.000001", "2022-02-03.json", late, reactions=[(1, "+1", ["U3"])]),
        _row("m5", "U2", "1643700000.000001", "2022-02-01.json", dt.datetime(2022, 2, 1, 12, tzinfo=UTC)),
    ]
    return [spark.createDataFrame(w, LANDED_SCHEMA) for w in (wave1, wave2)]


def test_daily_counts_take_files_in_any_order_and_publish_each_day_once(spark):
    base = tempfile.mkdtemp(prefix="murmur-stream-")
    landing, out = f"{base}/landing", f"{base}/daily"
    # Made-up messages, one a day for forty days; the newest file lands first.
    first = dt.datetime(2022, 1, 1, 12, tzinfo=UTC)
    days = [first + dt.timedelta(days=n) for n in range(40)]
    rows = [_row(f"m{n}", "U1", f"{int(d.timestamp())}.000001", f"{d:%Y-%m-%d}.json", d) for n, d in enumerate(days)]
    for row in reversed(rows):
        spark.createDataFrame([row], LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.daily_counts(landed_messages(spark, landing, 7), out, f"{base}/checkpoint")

    early = jobs.publish_days(spark, out, "2022-01-11 00:00:00").collect()
    assert sorted(r.date for r in early) == [f"2022-01-{d:02d}" for d in range(1, 9)]
    for _ in range(2):
        every = jobs.publish_days(spark, out, "2022-12-31 00:00:00").collect()
        assert sorted((r.date, r.messages) for r in every) == [(f"{d:%Y-%m-%d}", 1) for d in days]
