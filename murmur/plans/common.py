"""Loading helpers shared by the reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from murmur.operators.messages import kept_messages, with_time
from murmur.session import use_utc
from murmur.sources import tables


def load_kept(
    spark: SparkSession, root: str, time: bool = False, require: tuple[str, ...] | None = None
) -> DataFrame:
    """Kept message rows of a workspace, optionally with a ``time`` column.

    ``require`` names message fields of which the caller needs at least one
    set in every row it uses (see ``kept_messages``).
    """
    use_utc(spark)
    df = kept_messages(tables.chat_messages(spark, root), require=require)
    return with_time(df) if time else df


def load_members(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.chat_members(spark, root)


# Reference SQL (DuckDB dialect) shared by the reports' own checks: the kept
# message rows with their whole-second UTC time.  A query's SQL starts with
# ``WITH`` followed by this fragment.
KEPT_CTE = r"""
kept AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN make_timestamp(CAST(floor(TRY_CAST(ts AS DECIMAL(38,12))) AS BIGINT) * 1000000)
         END AS time
  FROM chat_messages
  WHERE COALESCE(client_msg_id, parent_user_id, text, type, subtype, "user", ts, thread_ts,
                 CAST(reply_count AS VARCHAR), CAST(reactions AS VARCHAR), bot_id,
                 CAST(edited AS VARCHAR)) IS NOT NULL
    AND (subtype IS NULL OR subtype NOT IN ('thread_broadcast', 'channel_join'))
)"""

# Reaction rows of kept messages: one per listed reactor, dated by the message.
REACTION_EVENTS_CTE = r"""
elems AS (SELECT client_msg_id, channel_name, "user" AS msg_owner, time, unnest(reactions) AS r FROM kept),
events AS (
  SELECT client_msg_id, channel_name, msg_owner, time, r.name AS name, unnest(r.users) AS msg_reactor
  FROM elems WHERE r IS NOT NULL
)"""

# Message text cleaning in DuckDB's dialect, mirroring murmur.functions.text.clean_text.
CLEAN_TEXT_SQL = r"""trim(
  regexp_replace(regexp_replace(regexp_replace(
    translate(translate(replace(translate(text, chr(160) || chr(8226), ' -'), chr(10) || chr(10), chr(10)),
                        '''' || '`', ''), chr(10), ' '),
    '(?s)<@.+?>', '', 'g'), '(?s)<http.+?\|.+?>', '', 'g'), '(?s)<http.+?>', '', 'g'),
  chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' ||
  chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) ||
  chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) ||
  chr(8239) || chr(8287) || chr(12288))"""


def run_all(actions, workers: int = 4) -> None:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    Jobs submitted from several driver threads share the executors, so a
    small job's idle cores serve the others; an error in any job is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer splits than the cluster has.

    For CPU-heavy row work (text cleaning, tokenising) over a source of few
    large row groups.  A source of many files already has at least as many
    splits as cores and is left as it is, so nothing is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
