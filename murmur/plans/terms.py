"""Term reports over root messages: corpus, frequencies, collocations, top terms, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.time import utc_month
from murmur.operators.messages import is_root, kept_messages, with_time
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.operators.terms import (
    adjacent_pairs,
    collocations,
    fold_plurals,
    folded_counts,
    lemma_rows,
    lemma_sequences,
    term_counts,
    with_row_id,
)
from murmur.plans.common import CLEAN_TEXT_SQL, KEPT_CTE, spread
from murmur.session import materialize, use_utc
from murmur.sources import tables

TOP_TERMS = 200


def _roots(spark: SparkSession, root: str, time: bool = False, require: tuple[str, ...] | None = None) -> DataFrame:
    use_utc(spark)
    raw = spread(tables.chat_messages(spark, root))
    kept = kept_messages(raw, require=require)
    if time:
        kept = with_time(kept)
    return with_row_id(kept.where(is_root()))


def _dictionaries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.lemma_forms(spark, root), tables.stop_terms(spark, root)


def normalized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Each root message as its content lemmas in order, joined by spaces."""
    lemmas, stops = _dictionaries(spark, root)
    roots = _roots(spark, root).withColumn("no_text", F.col("text").isNull())
    rows = lemma_rows(roots, lemmas, stops, keep_empty=True, carry=("client_msg_id", "no_text"))
    seq = lemma_sequences(rows, carry=("client_msg_id", "no_text"))
    return seq.select(
        "client_msg_id", F.when(~F.col("no_text"), F.array_join("lemmas", " ")).alias("lemmas")
    )


def _content_rows(spark: SparkSession, root: str, time: bool = False) -> DataFrame:
    """Lemmas of root rows with every stop list, short lemmas and numbers dropped."""
    lemmas, stops = _dictionaries(spark, root)
    carry = ("time",) if time else ()
    roots = _roots(spark, root, time, require=("text",))
    return lemma_rows(roots, lemmas, stops, stop_lists=None, drop_numbers=True, carry=carry)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Every term's count after stop words, numbers and plural folding."""
    return folded_counts(term_counts(_content_rows(spark, root)))


def term_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent lemma pairs whose log-likelihood ratio exceeds 30."""
    rows = materialize(_content_rows(spark, root))
    counts = term_counts(rows)
    total = rows.agg(F.count(F.lit(1))).scalar()
    pairs = adjacent_pairs(lemma_sequences(rows))
    return collocations(pairs, counts, total)


def top_terms(spark: SparkSession, root: str, limit: int = TOP_TERMS) -> DataFrame:
    """The ``limit`` most discussed terms, word pairs included, weighted by the largest count.

    Lemmas are folded to their singulars first; adjacent folded lemmas whose
    log-likelihood ratio exceeds the threshold become a term ``"a b"`` of
    their own, and the pair's count is taken off both words, dropping words
    left at zero or below.
    """
    rows = materialize(_content_rows(spark, root))
    folding = fold_plurals(term_counts(rows)).select(F.col("term").alias("lemma"), "folded_into")
    folded_rows = rows.join(folding, "lemma").select("rid", "pos", F.col("folded_into").alias("lemma"))
    words = term_counts(folded_rows)
    total = rows.agg(F.count(F.lit(1))).scalar()
    strong = collocations(adjacent_pairs(lemma_sequences(folded_rows)), words, total)
    taken = (
        strong.select(F.col("first").alias("term"), "pair_count")
        .unionByName(strong.select(F.col("second").alias("term"), "pair_count"))
        .groupBy("term")
        .agg(F.sum("pair_count").alias("taken"))
    )
    unigrams = words.join(taken, "term", "left").select(
        "term", (F.col("count") - F.coalesce("taken", F.lit(0))).cast("bigint").alias("count")
    )
    bigrams = strong.select(F.concat_ws(" ", "first", "second").alias("term"), F.col("pair_count").cast("bigint").alias("count"))
    terms = unigrams.unionByName(bigrams).where(F.col("count") > 0)
    top = top_k(terms, limit, [F.desc("count"), F.asc("term")])
    biggest = top.agg(F.max("count"))
    return top.select("term", "count", (F.col("count") / biggest.scalar()).alias("weight"))


def term_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each term per month of root messages."""
    rows = _content_rows(spark, root, time=True).where(F.col("time").isNotNull())
    return rows.groupBy(utc_month("time").alias("month"), F.col("lemma").alias("term")).agg(
        F.count(F.lit(1)).alias("count")
    )


def topic_experts(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """For each term, the ``limit`` members who answered the most threads about it.

    A thread is about the terms of its roots.  Both sides of the join are
    distinct per thread, so repeated rows and several replies count once, and
    counts are added up before they are shuffled by term.
    """
    lemmas, stops = _dictionaries(spark, root)
    thread = ("channel_name", "thread")
    kept = kept_messages(tables.chat_messages(use_utc(spark), root), require=("ts", "thread_ts"))
    roots = kept.where(is_root() & F.col("ts").isNotNull()).withColumn("thread", F.col("ts"))
    text = with_row_id(roots.select(*thread, "text").distinct())
    about = lemma_rows(text, lemmas, stops, stop_lists=None, drop_numbers=True, carry=thread).select(*thread, F.col("lemma").alias("term")).distinct()
    replies = kept.where(~is_root()).select("channel_name", F.col("thread_ts").alias("thread"), F.col("user").alias("member_id"))
    authors = roots.select(*thread, F.col("user").alias("member_id"))
    answers = replies.dropna().distinct().join(authors, [*thread, "member_id"], "left_anti")
    counts = about.join(answers, list(thread)).groupBy("term", "member_id").agg(F.count(F.lit(1)).alias("threads"))
    best = top_k_per_group(counts, limit, ["term"], [F.desc("threads"), F.asc("member_id")])
    return best.select("term", "rank", "member_id", "threads")


# Reference SQL for the term reports.
_TOKENS_CTE = "WITH" + KEPT_CTE + f""",
roots AS (SELECT row_number() OVER () AS rid, client_msg_id, channel_name, ts, time, text,
                 regexp_extract_all(lower({CLEAN_TEXT_SQL}), '[\\p{{L}}\\p{{N}}_]+') AS toks
          FROM kept WHERE parent_user_id IS NULL),
toks AS (SELECT rid, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM roots),
lem AS (SELECT t.rid, t.pos, COALESCE(f.lemma, t.token) AS lemma
        FROM toks t LEFT JOIN lemma_forms f ON f.form = t.token)"""

NORMALIZED_CORPUS_SQL = _TOKENS_CTE + """,
kept_lem AS (SELECT * FROM lem WHERE length(lemma) >= 3
             AND lemma NOT IN (SELECT term FROM stop_terms WHERE list_name = 'english'))
SELECT r.client_msg_id,
       CASE WHEN r.text IS NULL THEN NULL
            ELSE COALESCE((SELECT string_agg(k.lemma, ' ' ORDER BY k.pos) FROM kept_lem k WHERE k.rid = r.rid), '')
       END AS lemmas
FROM roots r
"""

_CONTENT = """,
content AS (SELECT * FROM lem WHERE length(lemma) >= 3 AND NOT regexp_full_match(lemma, '[0-9]+')
            AND lemma NOT IN (SELECT term FROM stop_terms))"""

TERM_FREQUENCIES_SQL = _TOKENS_CTE + _CONTENT + """,
c AS (SELECT lemma AS term, count(*) AS n FROM content GROUP BY 1),
f AS (SELECT c.term, c.n, CASE WHEN c.term LIKE '%s' AND c.term NOT LIKE '%ss'
                               AND EXISTS (SELECT 1 FROM c s WHERE s.term = left(c.term, length(c.term) - 1))
                          THEN left(c.term, length(c.term) - 1) ELSE c.term END AS target
      FROM c)
SELECT target AS term, CAST(sum(n) AS BIGINT) AS count FROM f GROUP BY 1
"""

TERM_TRENDS_MONTHLY_SQL = _TOKENS_CTE + _CONTENT + """
SELECT strftime(r.time, '%Y-%m') AS month, c.lemma AS term, count(*) AS count
FROM content c JOIN roots r USING (rid) WHERE r.time IS NOT NULL GROUP BY 1, 2
"""

TERM_COLLOCATIONS_SQL = _TOKENS_CTE + _CONTENT + """,
seq AS (SELECT rid, lemma, row_number() OVER (PARTITION BY rid ORDER BY pos) AS k FROM content),
pairs AS (SELECT a.lemma AS first, b.lemma AS second FROM seq a JOIN seq b ON a.rid = b.rid AND b.k = a.k + 1),
pc AS (SELECT first, second, count(*) AS c12 FROM pairs GROUP BY 1, 2),
uc AS (SELECT lemma AS term, count(*) AS n FROM content GROUP BY 1),
tot AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM content),
s AS (
  SELECT pc.first, pc.second, pc.c12, u1.n AS c1, u2.n AS c2, tot.n AS n
  FROM pc JOIN uc u1 ON u1.term = pc.first JOIN uc u2 ON u2.term = pc.second, tot
),
sc AS (
  SELECT first, second, c12,
    CASE WHEN n <= c1 OR n <= c2 THEN 0.0 ELSE 2 * (
        c12 * ln(greatest(c12 / c1, 1e-10)) + (c1 - c12) * ln(greatest(1 - c12 / c1, 1e-10))
      + (c2 - c12) * ln(greatest((c2 - c12) / (n - c1), 1e-10)) + (n - c1 - c2 + c12) * ln(greatest(1 - (c2 - c12) / (n - c1), 1e-10))
      - c12 * ln(greatest(c2 / n, 1e-10)) - (c1 - c12) * ln(greatest(1 - c2 / n, 1e-10))
      - (c2 - c12) * ln(greatest(c2 / n, 1e-10)) - (n - c1 - c2 + c12) * ln(greatest(1 - c2 / n, 1e-10))) END AS score
  FROM s
)
SELECT first, second, c12 AS pair_count, score FROM sc WHERE score > 30
"""

TOP_TERMS_SQL = _TOKENS_CTE + _CONTENT + """,
c AS (SELECT lemma AS term, count(*) AS n FROM content GROUP BY 1),
fold AS (SELECT c.term, CASE WHEN c.term LIKE '%s' AND c.term NOT LIKE '%ss'
                              AND EXISTS (SELECT 1 FROM c s WHERE s.term = left(c.term, length(c.term) - 1))
                         THEN left(c.term, length(c.term) - 1) ELSE c.term END AS w FROM c),
fc AS (SELECT x.rid, x.pos, f.w AS lemma FROM content x JOIN fold f ON f.term = x.lemma),
seq AS (SELECT rid, lemma, row_number() OVER (PARTITION BY rid ORDER BY pos) AS k FROM fc),
pairs AS (SELECT a.lemma AS first, b.lemma AS second FROM seq a JOIN seq b ON a.rid = b.rid AND b.k = a.k + 1),
pc AS (SELECT first, second, count(*) AS c12 FROM pairs GROUP BY 1, 2),
uc AS (SELECT lemma AS term, count(*) AS n FROM fc GROUP BY 1),
tot AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM content),
s AS (SELECT pc.first, pc.second, pc.c12, u1.n AS c1, u2.n AS c2, tot.n AS n
      FROM pc JOIN uc u1 ON u1.term = pc.first JOIN uc u2 ON u2.term = pc.second, tot),
sc AS (
  SELECT first, second, c12,
    CASE WHEN n <= c1 OR n <= c2 THEN 0.0 ELSE 2 * (
        c12 * ln(greatest(c12 / c1, 1e-10)) + (c1 - c12) * ln(greatest(1 - c12 / c1, 1e-10))
      + (c2 - c12) * ln(greatest((c2 - c12) / (n - c1), 1e-10)) + (n - c1 - c2 + c12) * ln(greatest(1 - (c2 - c12) / (n - c1), 1e-10))
      - c12 * ln(greatest(c2 / n, 1e-10)) - (c1 - c12) * ln(greatest(1 - c2 / n, 1e-10))
      - (c2 - c12) * ln(greatest(c2 / n, 1e-10)) - (n - c1 - c2 + c12) * ln(greatest(1 - c2 / n, 1e-10))) END AS score
  FROM s
),
strong AS (SELECT * FROM sc WHERE score > 30),
taken AS (SELECT term, sum(c12) AS t FROM (SELECT first AS term, c12 FROM strong UNION ALL SELECT second, c12 FROM strong) GROUP BY 1),
terms AS (
  SELECT uc.term, CAST(uc.n - COALESCE(taken.t, 0) AS BIGINT) AS count FROM uc LEFT JOIN taken USING (term)
  UNION ALL SELECT first || ' ' || second, c12 FROM strong
),
top AS (SELECT term, count FROM terms WHERE count > 0 ORDER BY count DESC, term LIMIT 200)
SELECT term, count, count / (SELECT max(count) FROM top) AS weight FROM top
"""

TOPIC_EXPERTS_SQL = _TOKENS_CTE + _CONTENT + """,
threads AS (SELECT DISTINCT channel_name, ts, lemma AS term FROM content JOIN roots USING (rid) WHERE ts IS NOT NULL),
answers AS (SELECT DISTINCT channel_name, thread_ts AS ts, "user" AS member_id FROM kept a WHERE parent_user_id IS NOT NULL AND "user" IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM kept r WHERE r.parent_user_id IS NULL AND r.channel_name = a.channel_name AND r.ts = a.thread_ts AND r."user" = a."user")),
counted AS (SELECT term, member_id, count(*) AS threads FROM threads JOIN answers USING (channel_name, ts) GROUP BY 1, 2),
ranked AS (SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY threads DESC, member_id) AS INT) AS rank, member_id, threads FROM counted)
SELECT * FROM ranked WHERE rank <= 3
"""
