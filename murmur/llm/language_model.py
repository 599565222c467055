"""Language-model scores: prediction by partial matching over bytes, and a word unigram baseline.

Both see a text as its words with A-Z in lower case, each followed by a space,
and an end.  The byte model knows every string of up to ``ORDER`` + 1 bytes of
the corpus, across spaces.  A byte is predicted from the longest context that
knows it; each step to a shorter one costs an escape, as likely as the longer
context has different followers, and bytes that the longer one knows no longer
count.

The most frequent longest strings and words, which make up a fixed share of
the corpus each, are looked up in memory, so there are only so many.  All
others are joined by Spark; the scores do not depend on where a string is
looked up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, measure_texts, small_batches
from murmur.session import materialize

ORDER = 6
# Never part of UTF-8 text: fills contexts that begin before the text, and ends it.
MARK = b"\xff"
# A word or byte window is frequent if it is at least one in so many; so no more of them can be.
FREQUENT, FREQUENT_WINDOW = 4_000_000, 16_000_000
# Different words and windows held at once while counting, and bytes cut up at once.
MOST_WORDS, MOST_WINDOWS, RUN_BYTES = 400_000, 3_000_000, 1_000_000
# A text's number in its run fits the byte that a window leaves free.
RUN_TEXTS = 256


def word_keys(words: list[bytes]) -> np.ndarray:
    """64-bit hashes; the empty word stands for the end of a text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def byte_windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, given as words: it and the ``ORDER`` bytes before it as one number; and each text's length."""
    pad = MARK * ORDER
    joined = [b" ".join([pad + words[0], *words[1:], MARK]) if words else pad + MARK for words in texts]
    b = np.frombuffer(b"".join(joined), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, joined), np.int64, len(joined))
    windows, inside = b.copy(), np.ones(len(b), bool)
    for back in range(1, ORDER + 1):
        windows[back:] |= b[:-back] << (8 * back)
        inside[np.cumsum(lengths) - lengths + back - 1] = False
    return windows[inside], lengths - ORDER


def in_runs(texts: Iterable[bytes]) -> Iterator[list[list[bytes]]]:
    """The texts' words, A-Z folded, in lists of about ``RUN_BYTES`` bytes and at most ``RUN_TEXTS`` texts."""
    run, size = [], 0
    for t in texts:
        run.append(t.lower().split())
        size += len(t)
        if size >= RUN_BYTES or len(run) == RUN_TEXTS:
            yield run
            run, size = [], 0
    if run:
        yield run


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys with the sums of their counts.  Empties ``parts``, so that they are not held twice."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(keys)
    keys = keys[order]
    counts = counts[order]
    del order
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(is_word, key, n)``: the hashes of all words and the longest byte windows, with their counts in all texts."""

    def rows_of(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(counts)], ["is_word", "key", "n"])

    def rows_of_words(words: Counter[bytes]) -> pa.RecordBatch:
        return rows_of(True, word_keys(list(words)), np.fromiter(words.values(), np.int64, len(words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for some in in_runs(t for batch in small_batches(batches, 500) for t in batch_texts(batch, text)):
            for split in some:
                words.update(split)
            words[b""] += len(some)
            if len(words) > MOST_WORDS:
                yield rows_of_words(words)
                words.clear()
            parts.append(np.unique(byte_windows(some)[0], return_counts=True))
            if sum(len(keys) for keys, _ in parts) > MOST_WINDOWS:
                parts = [add_up(parts)]
                if len(parts[0][0]) > MOST_WINDOWS // 2:
                    yield rows_of(False, *parts.pop())
        yield rows_of_words(words)
        if parts:
            yield rows_of(False, *add_up(parts))

    rows = docs.select(text).mapInArrow(run, "is_word boolean, key bigint, n bigint")
    return rows.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def last_bytes(key: Column, count: int) -> Column:
    return key.bitwiseAND((1 << 8 * count) - 1)


def node_key(key: Column, order: int) -> Column:
    """Where ``values`` has the chance of a window's last byte after the ``order`` bytes before it; the longest keep their key."""
    return last_bytes(key, order + 1) + F.lit(ORDER - order << 56)


def escape_key(key: Column, order: int) -> Column:
    """Where ``values`` has the escape from the ``order`` bytes before a window's last one."""
    return last_bytes(F.shiftright(key, 8), order) + F.lit(8 + order << 56)


@dataclass
class LanguageModel:
    """The frequent words' counts with the sums of all words; the frequent windows' log10 probabilities, and a table of all."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    kinds: int
    windows: np.ndarray
    chances: np.ndarray
    values: DataFrame

    def word_score(self, count: Column) -> Column:
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1)))

    def window_scores(self, windows: DataFrame) -> DataFrame:
        """``(key, score)``: log10 probability of each different window's last byte after the ones before it."""
        key = F.col("key")
        nodes = [F.struct(F.lit(k).alias("order"), F.lit(False).alias("escape"), node_key(key, k).alias("at")) for k in range(ORDER + 1)]
        escapes = [F.struct(F.lit(k).alias("order"), F.lit(True).alias("escape"), escape_key(key, k).alias("at")) for k in range(1, ORDER + 1)]
        asked = windows.select("key").distinct().select("key", F.inline(F.array(*nodes, *escapes)))
        found = asked.join(self.values.select(F.col("key").alias("at"), "value"), "at").groupBy("key").agg(
            F.max(F.when(~F.col("escape"), F.struct("order", "value"))).alias("node"),
            F.collect_list(F.when(F.col("escape"), F.struct("order", "value"))).alias("escapes"),
        )
        passed = F.filter("escapes", lambda e: e["order"] > F.col("node.order"))
        return found.select("key", F.aggregate(passed, F.col("node.value"), lambda total, e: total + e["value"]).alias("score"))


def window_values(longest: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The longest windows as ``(key, n, chance)``, and the logarithms of all chances and escapes as ``(key, value)``.

    Every different follower of a context leaves half a count to its escape.
    """
    key = F.col("key")
    levels, level = [], longest.select("key", "n")
    for order in range(ORDER, 0, -1):
        total = F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))
        levels.append(materialize(level.select("key", "n", ((F.col("n") - 0.5) / total).alias("chance"))))
        level = levels[-1].groupBy(last_bytes(key, order).alias("key")).agg(F.sum("n").alias("n"))
    count = F.coalesce("n", F.lit(0))
    every = longest.sparkSession.range(256).select(F.col("id").alias("key")).join(level, "key", "left")
    levels.append(materialize(every.select("key", count.alias("n"), ((count + 0.5) / (size + 128)).alias("chance"))))
    values = [x.select(node_key(key, ORDER - i).alias("key"), F.log10("chance").alias("value")) for i, x in enumerate(levels)]
    for i, (longer, shorter) in enumerate(pairwise(levels)):
        order = ORDER - i
        both = longer.select("key", "chance", last_bytes(key, order).alias("end")).join(
            shorter.select(F.col("key").alias("end"), F.col("chance").alias("other")), "end"
        )
        left = [F.greatest(1 - F.sum(c), F.lit(1e-12)) for c in ("chance", "other")]
        values.append(both.groupBy(escape_key(key, order).alias("key")).agg(F.log10(left[0] / left[1]).alias("value")))
    return levels[0], materialize(reduce(DataFrame.union, values))


def fit_language_model(counted: DataFrame) -> LanguageModel:
    """Brings to the driver the frequent words and windows, both of bounded number, and three sums."""
    words, longest = counted.filter("is_word"), counted.filter("NOT is_word")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter(F.col("n") * FREQUENT >= tokens).select("key", "n").sort("key").toArrow()
    size = longest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    nodes, values = window_values(longest, size)
    often = nodes.filter(F.col("n") * FREQUENT_WINDOW >= size).select("key", F.log10("chance").alias("chance")).toArrow()
    windows, chances = (c.to_numpy() for c in often.columns)
    order = np.argsort(windows)
    return LanguageModel(frequent["key"].to_numpy(), frequent["n"].to_numpy(), tokens, kinds, windows[order], chances[order], values)


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are among the sorted ones, and the places of those."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    known = sorted_keys[at] == keys
    return known, at[known]


def score_texts(docs: DataFrame, model: LanguageModel, counted: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both log10 probabilities.

    Tokens are the words and one end; known ones occur in the counted corpus.
    A null or empty text has only its end.
    """

    # Without the model's table, which tasks cannot hold.
    words, windows, chances = model.words, model.windows, model.chances
    word_scores = np.log10((model.counts + 0.5) / (model.tokens + 0.5 * (model.kinds + 1)))

    def look_up_words(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Per text: how many of its words are known, the sum of their values, and the other words."""
        different, place = np.unique(keys, return_inverse=True)
        found, at = places(words, different)
        value = np.zeros(len(different))
        value[found] = word_scores[at]
        starts, hit = np.cumsum(lengths) - lengths, found[place]
        n = np.add.reduceat(hit.astype(np.int64), starts)
        return n, np.add.reduceat(value[place], starts), np.split(keys[~hit], np.cumsum(lengths - n)[:-1])

    def look_up_windows(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text: the sum of its known windows' values, and its other windows."""
        asked = np.sort(keys.view(np.uint64) << 8 | np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths))
        text, keys = asked.astype(np.uint8), (asked >> 8).view(np.int64)
        found, at = places(windows, keys)
        sums = np.bincount(text[found], chances[at], len(lengths))
        text, keys = text[~found], keys[~found]
        return sums, np.split(keys[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=len(lengths)))[:-1])

    def measure(batch: pa.RecordBatch) -> list[list]:
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        for run in in_runs(batch_texts(batch, "_text")):
            n_tokens = np.fromiter(map(len, run), np.int64, len(run)) + 1
            n_known, base, rare = look_up_words(word_keys([w for split in run for w in (*split, b"")]), n_tokens)
            score, rare_windows = look_up_windows(*byte_windows(run))
            for column, values in zip(columns, (n_tokens, n_known, base, score, rare, rare_windows), strict=True):
                column.extend(values)
        return list(columns)

    columns = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("_row")
    rows = docs.select(columns, F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_id"))
    new = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, rare_windows array<bigint>"
    # Written once: the ids hold for all reads below.
    scored = materialize(measure_texts(rows, ["_text"], ["_row", "_id"], new, lambda: measure))
    rest = (
        scored.select("_id", F.explode("rare").alias("key"))
        .join(counted.filter("is_word").select("key", "n"), "key", "left")
        .groupBy("_id")
        .agg(F.count("n").alias("more_known"), F.sum(model.word_score(F.coalesce("n", F.lit(0)))).alias("more_base"))
    )
    # One row per text for the windows that the corpus has, and one for each that it lacks.
    looked_up = materialize(
        scored.select("_id", F.explode("rare_windows").alias("key")).join(model.values, "key", "left")
        .groupBy("_id", F.when(F.col("value").isNull(), F.col("key")).alias("key"))
        .agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    )
    new_windows = looked_up.filter("key IS NOT NULL")
    more = (
        new_windows.join(model.window_scores(new_windows), "key").select("_id", (F.col("n") * F.col("score")).alias("value"))
        .union(looked_up.filter("key IS NULL").select("_id", "value"))
        .groupBy("_id").agg(F.sum("value").alias("more_score"))
    )
    return scored.drop("rare", "rare_windows").join(rest, "_id", "left").join(more, "_id", "left").select(
        *(F.col("_row")[c].alias(c) for c in keep), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
