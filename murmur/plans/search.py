"""Search over the message archive: an inverted index that is built once and then read alone.

The index is a folder of Parquet tables:

``postings``
    One row per lemma and message: ``f`` times in a message of ``length``
    lemmas.  Rows lie in folders by the lemma's hash and are sorted by lemma
    within a file, so a search opens only its lemmas' folders and skips the
    row groups of other lemmas.
``terms``
    In how many messages each lemma occurs, laid out in the same way.
``totals``
    One row: messages, their average length, and the number of folders.
``lemma_forms``, ``stop_terms``
    The word lists that the index was built with; search words go through them too.

Scores are those of Okapi BM25 with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.ranking import top_k
from murmur.operators.terms import lemma_rows, with_row_id
from murmur.plans.common import CLEAN_TEXT_SQL, run_all, spread
from murmur.plans.curation import current_messages
from murmur.session import new_run_dir, staged, use_utc
from murmur.sources import tables
from murmur.sources.lake import write_snapshot

DEFAULT_WORDS = "docker port connection timeout"
FOLDERS = 64


def _folder(lemma: str, folders: int) -> Column:
    return F.pmod(F.hash(lemma), F.lit(folders)).alias("folder")


def build_index(messages: DataFrame, lemmas: DataFrame, stops: DataFrame, index: str, folders: int = FOLDERS) -> None:
    """Writes the index of ``messages`` (``client_msg_id``, ``channel_name``, ``text``; one row per id) to ``index``.

    Messages without any lemma are not part of it.  An older index in the same
    folder is replaced.  ``folders`` can grow with the archive.
    """
    rows = lemma_rows(with_row_id(messages), lemmas, stops, carry=("client_msg_id", "channel_name"))
    counts = rows.groupBy("client_msg_id", "channel_name", "lemma").agg(F.count(F.lit(1)).cast("int").alias("f"))
    with staged(counts) as found:
        lengths = found.groupBy("client_msg_id").agg(F.sum("f").cast("int").alias("length"))
        totals = lengths.agg(F.count(F.lit(1)).alias("messages"), F.avg("length").alias("average"), F.lit(folders).alias("folders"))
        terms = found.groupBy("lemma").agg(F.count(F.lit(1)).alias("n"))

        def write(table: DataFrame, name: str) -> None:
            placed = table.withColumn("folder", _folder("lemma", folders)).hint("rebalance", "folder")
            placed.sortWithinPartitions("folder", "lemma").write.mode("overwrite").partitionBy("folder").parquet(f"{index}/{name}")

        run_all(
            [
                lambda: write(found.join(lengths, "client_msg_id"), "postings"),
                lambda: write(terms, "terms"),
                lambda: write_snapshot(totals, f"{index}/totals"),
                lambda: write_snapshot(lemmas, f"{index}/lemma_forms"),
                lambda: write_snapshot(stops, f"{index}/stop_terms"),
            ]
        )


def search(spark: SparkSession, index: str, words: str, limit: int = 20) -> DataFrame:
    """``(rank, client_msg_id, channel_name, score)`` of the ``limit`` messages that match ``words`` best.

    Reads only the index.  Case, order and repeats of the words don't matter.
    Words that are no lemmas, or that no message holds, add nothing; without
    any other the result is empty.
    """
    read = lambda name: spark.read.parquet(f"{index}/{name}")
    messages, average, folders = read("totals").first()
    asked = spark.createDataFrame([(0, words)], "rid int, text string")
    lemmas = lemma_rows(asked, read("lemma_forms"), read("stop_terms")).select("lemma", _folder("lemma", folders)).distinct().collect()
    wanted = F.col("folder").isin([r.folder for r in lemmas]) & F.col("lemma").isin([r.lemma for r in lemmas])
    if not messages or not lemmas:
        return spark.createDataFrame([], "rank int, client_msg_id string, channel_name string, score double")
    matches = read("postings").where(wanted).join(read("terms").where(wanted).select("lemma", "n"), "lemma")
    rarity = F.log(1 + (messages - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / average))
    scored = matches.groupBy("client_msg_id", "channel_name").agg(F.sum(rarity * weight).alias("score"))
    best = top_k(scored.where("score > 0"), limit, [F.desc(F.round("score", 6)), F.asc("client_msg_id")])
    return best.select("rank", "client_msg_id", "channel_name", "score")


def archive_search(spark: SparkSession, root: str, words: str = DEFAULT_WORDS) -> DataFrame:
    """Indexes the workspace's current messages and searches them for ``words``."""
    use_utc(spark)
    index = new_run_dir(spark, "index")
    messages = current_messages(spread(tables.chat_messages(spark, root)))
    build_index(messages, tables.lemma_forms(spark, root), tables.stop_terms(spark, root), index)
    return search(spark, index, words)


# Reference SQL: the current messages that are no system messages, and their lemmas.
CURRENT_LEMMAS_CTE = rf"""
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY client_msg_id ORDER BY (edited.ts IS NOT NULL) DESC,
              CASE WHEN regexp_full_match(edited.ts, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(edited.ts AS DECIMAL(38,12)) END DESC NULLS LAST,
              file_modified DESC, file_name DESC, text DESC NULLS LAST) AS version
  FROM chat_messages WHERE client_msg_id IS NOT NULL AND ts IS NOT NULL
),
cur AS (SELECT * FROM versions WHERE version = 1 AND (subtype IS NULL OR subtype NOT IN ('thread_broadcast', 'channel_join'))),
toks AS (SELECT client_msg_id, unnest(regexp_extract_all(lower({CLEAN_TEXT_SQL}), '[\p{{L}}\p{{N}}_]+')) AS token FROM cur),
lem AS (SELECT client_msg_id, COALESCE(f.lemma, token) AS lemma FROM toks LEFT JOIN lemma_forms f ON f.form = token),
content AS (SELECT * FROM lem WHERE length(lemma) >= 3 AND lemma NOT IN (SELECT term FROM stop_terms WHERE list_name = 'english'))"""

ARCHIVE_SEARCH_SQL = CURRENT_LEMMAS_CTE + """,
asked AS (SELECT DISTINCT COALESCE(f.lemma, w) AS lemma FROM (SELECT unnest(['docker', 'port', 'connection', 'timeout']) AS w)
          LEFT JOIN lemma_forms f ON f.form = w),
post AS (SELECT client_msg_id, lemma, count(*) AS f FROM content GROUP BY 1, 2),
len AS (SELECT client_msg_id, count(*) AS l FROM content GROUP BY 1),
tot AS (SELECT count(*) AS n_all, avg(l) AS a FROM len),
df AS (SELECT lemma, count(*) AS n FROM post GROUP BY 1),
s AS (SELECT client_msg_id, sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
      FROM post JOIN asked USING (lemma) JOIN df USING (lemma) JOIN len USING (client_msg_id), tot GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, client_msg_id) AS INT) AS rank, client_msg_id, channel_name, score
FROM s JOIN cur USING (client_msg_id) WHERE score > 0 ORDER BY rank LIMIT 20
"""
