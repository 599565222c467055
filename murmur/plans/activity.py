"""Activity reports: volume over time, per channel, per member, per local hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.time import utc_month
from murmur.operators.activity import activity_series, daily_message_counts, monthly_avg_daily, rolling_daily_totals
from murmur.operators.messages import is_root
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.operators.reactions import reaction_events
from murmur.operators.users import member_labels, member_offsets
from murmur.plans.common import KEPT_CTE, REACTION_EVENTS_CTE, load_kept, load_members

# The span of the export: first and last day of the daily files.
EXPORT_FIRST_DAY = "2020-10-22"
EXPORT_LAST_DAY = "2022-04-22"
EXPORT_LAST_MONTH = "2022-04"

SESSION_GAP_SECONDS = 1800
SECONDS_PER_WEEK = 7 * 86400
# 1970-01-01 was a Thursday: shift epoch seconds by three days so 0 is Monday 00:00.
EPOCH_TO_MONDAY = 3 * 86400


def activity_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily root and reply counts on one date axis."""
    kept = load_kept(spark, root, time=True, require=("ts",))
    return activity_series(
        {
            "messages_daily": daily_message_counts(kept.where(is_root())),
            "thread_replies_daily": daily_message_counts(kept.where(~is_root())),
        }
    )


ACTIVITY_OVER_TIME_SQL = "WITH" + KEPT_CTE + """
SELECT CASE WHEN parent_user_id IS NULL THEN 'messages_daily' ELSE 'thread_replies_daily' END AS series,
       strftime(time, '%Y-%m-%d') AS date, count(*) AS events
FROM kept WHERE time IS NOT NULL
GROUP BY 1, 2
"""


def monthly_avg_daily_messages(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily root count per month, over days with a root."""
    kept = load_kept(spark, root, time=True, require=("ts",))
    return monthly_avg_daily(daily_message_counts(kept.where(is_root())))


MONTHLY_AVG_DAILY_MESSAGES_SQL = "WITH" + KEPT_CTE + """,
daily AS (SELECT strftime(time, '%Y-%m-%d') AS date, count(*) AS events
          FROM kept WHERE time IS NOT NULL AND parent_user_id IS NULL GROUP BY 1)
SELECT substr(date, 1, 7) AS month, count(*) AS active_days, avg(events) AS avg_daily
FROM daily GROUP BY 1
"""


def channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and file month: messages, roots, replies, authors, reactions."""
    kept = load_kept(spark, root).withColumn("month", F.substring("file_name", 1, 7))
    listed = F.aggregate(
        F.coalesce(F.col("reactions"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.coalesce(F.size(r["users"]), F.lit(0)).cast("bigint"),
    )
    per_author = kept.groupBy("channel_name", "month", "user").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_root()).alias("roots"),
        F.sum(F.when(F.col("reactions").isNull(), F.lit(0).cast("bigint")).otherwise(listed)).alias("reactions"),
    )
    return per_author.groupBy("channel_name", "month").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("roots").cast("bigint").alias("roots"),
        (F.sum("messages") - F.sum("roots")).cast("bigint").alias("replies"),
        F.count("user").alias("authors"),
        F.sum("reactions").cast("bigint").alias("reactions"),
    )


CHANNEL_ACTIVITY_SQL = "WITH" + KEPT_CTE + """,
listed AS (
  SELECT channel_name, substr(file_name, 1, 7) AS month,
         CAST(COALESCE(sum(len(r.users)), 0) AS BIGINT) AS n
  FROM (SELECT channel_name, file_name, unnest(reactions) AS r FROM kept) WHERE r IS NOT NULL GROUP BY 1, 2
),
base AS (
  SELECT channel_name, substr(file_name, 1, 7) AS month, count(*) AS messages,
         count(*) FILTER (WHERE parent_user_id IS NULL) AS roots,
         count(*) FILTER (WHERE parent_user_id IS NOT NULL) AS replies,
         count(DISTINCT "user") AS authors
  FROM kept GROUP BY 1, 2
)
SELECT b.channel_name, b.month, b.messages, b.roots, b.replies, b.authors,
       COALESCE(l.n, 0) AS reactions
FROM base b LEFT JOIN listed l USING (channel_name, month)
"""


def rolling_7day_activity(
    spark: SparkSession, root: str, first_day: str = EXPORT_FIRST_DAY, last_day: str = EXPORT_LAST_DAY
) -> DataFrame:
    """Per channel and every day of the export span: the day's count and trailing 7-day sum."""
    kept = load_kept(spark, root, time=True)
    return rolling_daily_totals(kept, first_day, last_day).select("channel_name", "date", "messages", "last_7_days")


ROLLING_7DAY_ACTIVITY_SQL = "WITH" + KEPT_CTE + """,
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-10-22', DATE '2022-04-23', INTERVAL 1 DAY) t(d)),
chans AS (SELECT DISTINCT channel_name FROM kept),
daily AS (SELECT channel_name, CAST(time AS DATE) AS date, count(*) AS n FROM kept WHERE time IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT c.channel_name, d.date, COALESCE(x.n, 0) AS messages
  FROM chans c CROSS JOIN days d LEFT JOIN daily x ON x.channel_name = c.channel_name AND x.date = d.date
)
SELECT channel_name, date, CAST(messages AS BIGINT) AS messages,
       CAST(sum(messages) OVER (PARTITION BY channel_name ORDER BY date
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_7_days
FROM grid
"""


def local_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages by weekday (1 = Monday) and hour of each author's local time.

    Messages are first counted per (author, second of the UTC week), which
    collapses a busy author's rows before the join to member offsets; the
    shift by the author's offset is then applied to those counts.
    """
    kept = load_kept(spark, root, time=True, require=("user",)).where(F.col("user").isNotNull() & F.col("time").isNotNull())
    second_of_week = F.pmod(F.unix_seconds("time") + F.lit(EPOCH_TO_MONDAY), F.lit(SECONDS_PER_WEEK))
    per_second = kept.groupBy(F.col("user").alias("id"), second_of_week.alias("sow")).agg(F.count(F.lit(1)).alias("n"))
    offsets = member_offsets(load_members(spark, root)).where(F.col("tz_offset").isNotNull())
    local = F.pmod(F.col("sow") + F.col("tz_offset").cast("bigint"), F.lit(SECONDS_PER_WEEK))
    shifted = per_second.join(offsets, "id").withColumn("local", local)
    return shifted.groupBy(
        (F.floor(F.col("local") / 86400) + 1).cast("int").alias("weekday"),
        F.floor(F.pmod(F.col("local"), F.lit(86400)) / 3600).cast("int").alias("hour"),
    ).agg(F.sum("n").cast("bigint").alias("messages"))


LOCAL_HOUR_ACTIVITY_SQL = "WITH" + KEPT_CTE + """,
offs AS (
  SELECT id, tz_offset FROM (
    SELECT id, tz_offset, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST,
                                             tz_offset DESC NULLS LAST) AS rn
    FROM chat_members WHERE id IS NOT NULL AND id <> 'id') WHERE rn = 1 AND tz_offset IS NOT NULL
),
shifted AS (
  SELECT k.time + to_seconds(o.tz_offset) AS t
  FROM kept k JOIN offs o ON k."user" = o.id WHERE k.time IS NOT NULL
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS messages
FROM shifted GROUP BY 1, 2
"""


def _activity_ids(kept: DataFrame) -> DataFrame:
    """(id, time, channel_name, writer, reactor) rows: authors and listed reactors."""
    writers = kept.where(F.col("user").isNotNull()).select(
        F.col("user").alias("id"), "time", "channel_name", F.lit(1).alias("w"), F.lit(0).alias("r")
    )
    reactors = reaction_events(kept, keep=("time", "channel_name")).where(F.col("msg_reactor").isNotNull()).select(
        F.col("msg_reactor").alias("id"), "time", "channel_name", F.lit(0).alias("w"), F.lit(1).alias("r")
    )
    return writers.unionByName(reactors)


def monthly_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct writers, reactors and active ids per month.

    Ids are first reduced to one row per (month, id), so a busy member is
    combined map-side before the final count.
    """
    kept = load_kept(spark, root, time=True, require=("user", "reactions"))
    acts = _activity_ids(kept).where(F.col("time").isNotNull())
    per_id = acts.groupBy(utc_month("time").alias("month"), "id").agg(F.max("w").alias("w"), F.max("r").alias("r"))
    return per_id.groupBy("month").agg(
        F.sum("w").cast("bigint").alias("writers"),
        F.sum("r").cast("bigint").alias("reactors"),
        F.count(F.lit(1)).alias("active"),
    )


MONTHLY_ACTIVE_MEMBERS_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
acts AS (
  SELECT strftime(time, '%Y-%m') AS month, "user" AS id, 1 AS w, 0 AS r FROM kept
  WHERE "user" IS NOT NULL AND time IS NOT NULL
  UNION ALL
  SELECT strftime(time, '%Y-%m'), msg_reactor, 0, 1 FROM events WHERE msg_reactor IS NOT NULL AND time IS NOT NULL
)
SELECT month, count(DISTINCT id) FILTER (WHERE w = 1) AS writers,
       count(DISTINCT id) FILTER (WHERE r = 1) AS reactors, count(DISTINCT id) AS active
FROM acts GROUP BY month
"""


def approx_monthly_active_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active ids per (channel, month), by HyperLogLog++ sketches."""
    kept = load_kept(spark, root, time=True, require=("user", "reactions"))
    acts = _activity_ids(kept).where(F.col("time").isNotNull())
    return acts.groupBy("channel_name", utc_month("time").alias("month")).agg(
        F.approx_count_distinct("id", rsd).alias("active")
    )


def member_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per member: roots, replies, reactions given and received, first and last active day."""
    kept = load_kept(spark, root, time=True, require=("user", "reactions"))
    zero = F.lit(0).cast("bigint")
    written = kept.where(F.col("user").isNotNull()).groupBy(F.col("user").alias("member_id")).agg(
        F.count_if(is_root()).alias("roots"),
        F.count_if(~is_root()).alias("replies"),
        F.min(F.to_date("time")).alias("first"),
        F.max(F.to_date("time")).alias("last"),
    )
    events = reaction_events(kept)
    given = events.where(F.col("msg_reactor").isNotNull()).groupBy(F.col("msg_reactor").alias("member_id")).agg(
        F.count(F.lit(1)).alias("given")
    )
    received = events.where(F.col("msg_owner").isNotNull()).groupBy(F.col("msg_owner").alias("member_id")).agg(
        F.count(F.lit(1)).alias("received")
    )
    # Received counts only ids that also write or react, so it joins to the union of both sides.
    people = written.join(given, "member_id", "full")
    return people.join(received, "member_id", "left").select(
        "member_id",
        F.coalesce("roots", zero).alias("roots"),
        F.coalesce("replies", zero).alias("replies"),
        F.coalesce("given", zero).alias("given"),
        F.coalesce("received", zero).alias("received"),
        F.date_format("first", "yyyy-MM-dd").alias("first_day"),
        F.date_format("last", "yyyy-MM-dd").alias("last_day"),
    )


MEMBER_ACTIVITY_SQL = "WITH" + KEPT_CTE + "," + REACTION_EVENTS_CTE + """,
w AS (SELECT "user" AS member_id, count(*) FILTER (WHERE parent_user_id IS NULL) AS roots,
             count(*) FILTER (WHERE parent_user_id IS NOT NULL) AS replies,
             min(CAST(time AS DATE)) AS f, max(CAST(time AS DATE)) AS l
      FROM kept WHERE "user" IS NOT NULL GROUP BY 1),
g AS (SELECT msg_reactor AS member_id, count(*) AS given FROM events WHERE msg_reactor IS NOT NULL GROUP BY 1),
r AS (SELECT msg_owner AS member_id, count(*) AS received FROM events WHERE msg_owner IS NOT NULL GROUP BY 1),
ids AS (SELECT member_id FROM w UNION SELECT member_id FROM g)
SELECT ids.member_id, COALESCE(w.roots, 0) AS roots, COALESCE(w.replies, 0) AS replies,
       COALESCE(g.given, 0) AS given, COALESCE(r.received, 0) AS received,
       strftime(w.f, '%Y-%m-%d') AS first_day, strftime(w.l, '%Y-%m-%d') AS last_day
FROM ids LEFT JOIN w USING (member_id) LEFT JOIN g USING (member_id) LEFT JOIN r USING (member_id)
"""


def top_posters(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The ``limit`` members with most messages, their label and share of all messages."""
    kept = load_kept(spark, root)
    total = kept.agg(F.count(F.lit(1)))
    counts = kept.where(F.col("user").isNotNull()).groupBy(F.col("user").alias("member_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = top_k(counts, limit, [F.desc("messages"), F.asc("member_id")])
    labels = member_labels(load_members(spark, root)).withColumnRenamed("id", "member_id")
    return top.join(labels, "member_id", "left").select(
        "rank", "member_id", "label", "messages", (F.col("messages") / total.scalar()).alias("share")
    )


TOP_POSTERS_SQL = "WITH" + KEPT_CTE + """,
c AS (SELECT "user" AS member_id, count(*) AS messages FROM kept WHERE "user" IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(row_number() OVER (ORDER BY messages DESC, member_id) AS INTEGER) AS rank, member_id, messages
      FROM c ORDER BY messages DESC, member_id LIMIT 20),
lab AS (SELECT id, min(name) AS label FROM chat_members WHERE id IS NOT NULL AND id <> 'id' GROUP BY id)
SELECT t.rank, t.member_id, lab.label, t.messages, t.messages / (SELECT count(*) FROM kept) AS share
FROM t LEFT JOIN lab ON lab.id = t.member_id
"""


def cross_channel_members(spark: SparkSession, root: str, limit: int = 25) -> DataFrame:
    """Members active in the most channels, ties by messages then id."""
    kept = load_kept(spark, root, require=("user",)).where(F.col("user").isNotNull())
    per_channel = kept.groupBy("user", "channel_name").agg(F.count(F.lit(1)).alias("n"))
    per_member = per_channel.groupBy(F.col("user").alias("member_id")).agg(
        F.count(F.lit(1)).alias("channels"), F.sum("n").cast("bigint").alias("messages")
    )
    ranked = top_k(per_member, limit, [F.desc("channels"), F.desc("messages"), F.asc("member_id")])
    return ranked.select(F.col("rank").cast("int"), "member_id", "channels", "messages")


CROSS_CHANNEL_MEMBERS_SQL = "WITH" + KEPT_CTE + """,
c AS (SELECT "user" AS member_id, count(DISTINCT channel_name) AS channels, count(*) AS messages
      FROM kept WHERE "user" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY channels DESC, messages DESC, member_id) AS INTEGER) AS rank,
       member_id, channels, messages
FROM c ORDER BY channels DESC, messages DESC, member_id LIMIT 25
"""


def channel_member_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared writers and Jaccard index for each pair of channels.

    Writers are grouped by the sorted set of channels they write in; pairs of
    channels are formed once per distinct set (weighted by its writers), not
    once per writer, so the pair step is bounded by the number of distinct
    channel sets.
    """
    kept = load_kept(spark, root, require=("user",)).where(F.col("user").isNotNull())
    writers = kept.select("user", "channel_name").distinct()
    sizes = writers.groupBy("channel_name").agg(F.count(F.lit(1)).alias("size"))
    signatures = writers.groupBy("user").agg(F.array_sort(F.collect_list("channel_name")).alias("chans"))
    weighted = signatures.where(F.size("chans") >= 2).groupBy("chans").agg(F.count(F.lit(1)).alias("w"))
    pairs = (
        weighted.select("w", F.posexplode("chans").alias("i", "channel_a"), "chans")
        .select("w", "channel_a", F.explode(F.slice("chans", F.col("i") + 2, F.lit(1 << 30))).alias("channel_b"))
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("w").cast("bigint").alias("shared"))
    )
    sa = sizes.withColumnRenamed("channel_name", "channel_a").withColumnRenamed("size", "size_a")
    sb = sizes.withColumnRenamed("channel_name", "channel_b").withColumnRenamed("size", "size_b")
    return (
        pairs.join(sa, "channel_a")
        .join(sb, "channel_b")
        .select(
            "channel_a",
            "channel_b",
            "shared",
            (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
        )
    )


CHANNEL_MEMBER_OVERLAP_SQL = "WITH" + KEPT_CTE + """,
w AS (SELECT DISTINCT channel_name, "user" AS u FROM kept WHERE "user" IS NOT NULL),
s AS (SELECT channel_name, count(*) AS n FROM w GROUP BY 1),
p AS (SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS shared
      FROM w a JOIN w b ON a.u = b.u AND a.channel_name < b.channel_name GROUP BY 1, 2)
SELECT p.channel_a, p.channel_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN s sa ON sa.channel_name = p.channel_a JOIN s sb ON sb.channel_name = p.channel_b
"""


def member_retention_cohorts(spark: SparkSession, root: str, last_month: str = EXPORT_LAST_MONTH) -> DataFrame:
    """Writers by month of first message, and how many write again each later month."""
    kept = load_kept(spark, root, time=True, require=("user",)).where(F.col("user").isNotNull() & F.col("time").isNotNull())
    months = kept.select("user", F.trunc(F.to_date("time"), "month").alias("m")).distinct()
    firsts = months.groupBy("user").agg(F.min("m").alias("cohort_m"))
    cohort_sizes = firsts.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("size"))
    returns = (
        months.join(firsts, "user")
        .groupBy("cohort_m", F.months_between("m", "cohort_m").cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("members"))
    )
    end = F.to_date(F.lit(f"{last_month}-01"))
    span = F.months_between(end, "cohort_m").cast("int")
    offsets = F.when(span >= 0, F.sequence(F.lit(0), span)).otherwise(F.array().cast("array<int>"))
    grid = cohort_sizes.select("cohort_m", F.explode(offsets).alias("months_after"))
    return grid.join(returns, ["cohort_m", "months_after"], "left").select(
        F.date_format("cohort_m", "yyyy-MM").alias("cohort"),
        "months_after",
        F.coalesce("members", F.lit(0).cast("bigint")).alias("members"),
    )


MEMBER_RETENTION_COHORTS_SQL = "WITH" + KEPT_CTE + """,
m AS (SELECT DISTINCT "user" AS u, date_trunc('month', time) AS m FROM kept WHERE "user" IS NOT NULL AND time IS NOT NULL),
f AS (SELECT u, min(m) AS c FROM m GROUP BY u),
cs AS (SELECT DISTINCT c FROM f),
grid AS (SELECT c, CAST(k AS INTEGER) AS months_after FROM cs,
         range(0, date_diff('month', c, TIMESTAMP '2022-04-01') + 1) t(k)),
r AS (SELECT f.c, date_diff('month', f.c, m.m) AS k, count(*) AS n FROM m JOIN f USING (u) GROUP BY 1, 2)
SELECT strftime(g.c, '%Y-%m') AS cohort, g.months_after, CAST(COALESCE(r.n, 0) AS BIGINT) AS members
FROM grid g LEFT JOIN r ON r.c = g.c AND r.k = g.months_after
"""


def distinct_multiplicity(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, m)``: how many distinct whole rows share each key.

    Exact repeats can only occur among rows with equal keys.  Rows are first
    counted per key from the key columns alone; only keys held by more than
    one row have their rows compared whole.  So the whole-row comparison, the
    expensive part, covers the few candidate rows rather than the table.
    """
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    shared = per_key.where(F.col("c") > 1).select(*keys)
    exact = rows.join(shared, keys, "left_semi").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("d"))
    return per_key.join(exact, keys, "left").select(
        *keys, F.when(F.col("c") > 1, F.col("d")).otherwise(F.lit(1)).cast("bigint").alias("m")
    )


def member_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a member's messages separated by gaps longer than ``gap_seconds``.

    Exact repeated rows count once.  Sessions are found in two steps so that
    a very busy member is never sorted in one task.  First, within each
    (member, UTC day), Spark's session windows merge messages no more than
    ``gap_seconds`` apart (a message starting at or before the current
    window's end joins it).  Then the day pieces of each member, far fewer
    than its messages, are chained in time order, and a piece starting within
    ``gap_seconds`` of the previous piece's end continues its session.
    """
    kept = load_kept(spark, root, time=True, require=("user",))
    rows = kept.where(F.col("user").isNotNull() & F.col("time").isNotNull())
    times = distinct_multiplicity(rows, ["user", "time"])
    gap = f"{gap_seconds} seconds"
    pieces = times.groupBy(
        F.col("user").alias("member_id"), F.to_date("time").alias("day"), F.session_window("time", gap)
    ).agg(F.min("time").alias("start"), F.max("time").alias("end"), F.sum("m").alias("n"))
    w = Window.partitionBy("member_id").orderBy("start")
    prev_end = F.lag("end").over(w)
    opens = F.when(prev_end.isNull() | (F.unix_seconds("start") - F.unix_seconds(prev_end) > gap_seconds), 1).otherwise(0)
    numbered = pieces.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("member_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").cast("bigint").alias("messages")
    ).select("member_id", "session_start", "session_end", "messages")


MEMBER_SESSIONS_SQL = "WITH" + KEPT_CTE + """,
d AS (SELECT DISTINCT * FROM kept),
r AS (SELECT "user" AS u, time FROM d WHERE "user" IS NOT NULL AND time IS NOT NULL),
g AS (SELECT u, time, CASE WHEN lag(time) OVER (PARTITION BY u ORDER BY time) IS NULL
                            OR epoch(time) - epoch(lag(time) OVER (PARTITION BY u ORDER BY time)) > 1800
                           THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT u, time, sum(s) OVER (PARTITION BY u ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT u AS member_id, min(time) AS session_start, max(time) AS session_end, count(*) AS messages
FROM n GROUP BY u, sid
"""


def channel_peak_hours(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """Per channel, the ``limit`` busiest (UTC weekday, hour) slots of the week by kept messages.

    Weekday 1 is Monday; ties are broken by weekday then hour.
    """
    kept = load_kept(spark, root, time=True, require=("ts",)).where(F.col("time").isNotNull())
    slots = kept.groupBy(
        "channel_name",
        F.weekday("time").cast("int").alias("weekday0"),
        F.hour("time").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("messages"))
    slots = slots.withColumn("weekday", F.col("weekday0") + 1).drop("weekday0")
    ranked = top_k_per_group(slots, limit, ["channel_name"], [F.desc("messages"), F.asc("weekday"), F.asc("hour")])
    return ranked.select("channel_name", F.col("rank").cast("int"), "weekday", "hour", "messages")


CHANNEL_PEAK_HOURS_SQL = "WITH" + KEPT_CTE + """,
s AS (SELECT channel_name, CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour, count(*) AS messages
      FROM kept WHERE time IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel_name ORDER BY messages DESC, weekday, hour) AS INTEGER) AS rank FROM s)
SELECT channel_name, rank, weekday, hour, messages FROM r WHERE rank <= 3
"""
