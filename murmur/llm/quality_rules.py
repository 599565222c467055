"""Quality rules: heuristic counts, and how far a text's make-up lies from its language's.

Two histograms describe a text: its bytes by character class, and its words
among the most common words of its language.  Their Jensen-Shannon distances
to the language's own histograms, learned from the whole corpus, tell running
prose from tables, symbol noise, shouting and looping words.

Words are counted in ``BINS`` hash bins, so a language's histogram has a
fixed size and sums exactly over all documents; its fullest bins hold its
common words.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, measure_texts

# Character classes by byte: 0 lower case, 1 upper case, 2 digit, 3 white space,
# 4 sentence marks, 5 other ASCII, 6 beyond ASCII.
CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[np.arange(97, 123)] = 0
_CLASS[np.arange(65, 91)] = 1
_CLASS[np.arange(48, 58)] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(b".,;:?'\"()-")] = 4
_CLASS[128:] = 6

_SYMBOLS = b"#*$%&|<>"

# Distances beyond these are rare in prose of any length and common in junk.
CLASS_LIMIT = 0.3
WORD_LIMIT = 0.32

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def class_histogram(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=CLASSES)


def heuristic_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The five counts of ``COUNTS`` for one text."""
    spelled = b"".join(words)
    chars = len(spelled) - int(np.count_nonzero(np.frombuffer(spelled, np.uint8) & 0xC0 == 0x80))
    symbols = len(spelled) - len(spelled.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur more than once."""
    if len(words) <= size:
        return 0
    windows = list(zip(*(words[k:] for k in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    count, end = 0, 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            count += i + size - max(i, end)
            end = i + size
    return count


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Square root of the Jensen-Shannon divergence in bits: 0 for equal, 1 for disjoint histograms."""
    if not p.sum() or not q.sum():
        return 0.0 if p.sum() == q.sum() else 1.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    terms = [np.log2(a[a > 0] / m[a > 0]) @ a[a > 0] for a in (p, q)]
    return max(0.0, float(sum(terms)) / 2) ** 0.5


BINS = 4096
COMMON = 50


def word_bins(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, b"\n".join(words).lower().split()), np.int64, len(words)) % BINS


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, bin, n)``: character classes (bins below 0, from -1 down) and word bins of every language."""
    schema = "lang string, bin int, n bigint"

    def run(batches):
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch.column("lang").to_pylist(), batch_texts(batch, "text"), strict=True):
                total = sums.setdefault(name, np.zeros(CLASSES + BINS, np.int64))
                total[:CLASSES] += class_histogram(t)
                np.add.at(total, CLASSES + word_bins(t.split()), 1)
        for name, total in sums.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bins), pa.string()), pa.array(np.where(bins < CLASSES, -1 - bins, bins - CLASSES), pa.int32()),
                 pa.array(total[bins])], ["lang", "bin", "n"],
            )

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).mapInArrow(run, schema)
    return rows.groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def common_bins(references: DataFrame) -> dict[str | None, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: class histogram, the histogram of its common words and the rest, and each bin's place in it.

    Only the ``COMMON`` fullest word bins, one sum and the classes of each
    language come to the driver.
    """
    fullest = Window.partitionBy("lang", F.col("bin") < 0).orderBy(F.desc("n"), "bin")
    rows = (
        references.withColumn("place", F.row_number().over(fullest))
        .withColumn("bin", F.when((F.col("bin") < 0) | (F.col("place") <= COMMON), F.col("bin")).otherwise(BINS))
        .groupBy("lang", "bin").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    )
    found: dict[str | None, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for row in rows.collect():
        classes, common, place = found.setdefault(
            row.lang, (np.zeros(CLASSES), np.zeros(COMMON + 1), np.full(BINS, COMMON))
        )
        if row.bin < 0:
            classes[-1 - row.bin] = row.n
        elif row.bin == BINS:
            common[COMMON] = row.n
        else:
            common[row.place - 1] = row.n
            place[row.bin] = row.place - 1
    return found


def apply_quality_rules(
    docs: DataFrame, keep: list[str], text: str = "text", lang: str = "lang", class_limit: float = CLASS_LIMIT,
    word_limit: float = WORD_LIMIT, least_words: int = 50, least_reference: int = 10_000,
) -> DataFrame:
    """The ``keep`` columns with the counts of ``COUNTS``, both distances, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over half of them in
    repeated windows.  ``kept`` also asks that neither distance exceeds its
    limit.  A short text strays from any histogram by chance, so the expected
    share of that, which falls with its length, is taken off first.  Languages
    with under ``least_reference`` words have no say, and their distances are
    null; null languages form one of their own, null texts are empty.
    """
    references = common_bins(language_references(docs, text, lang))

    def make():
        def distance(histogram: np.ndarray, reference: np.ndarray, n: int) -> float:
            chance = (len(histogram) - 1) / (8 * np.log(2) * max(n, 1))
            return max(0.0, js_distance(histogram, reference) ** 2 - chance) ** 0.5

        def measure(batch):
            rows = []
            for name, t in zip(batch.column("_lang").to_pylist(), batch_texts(batch, "_text"), strict=True):
                words = t.split()
                counts = heuristic_counts(t, words)
                classes, common, place = references[name]
                by_class = by_word = None
                if common.sum() >= least_reference:
                    by_class = distance(class_histogram(t), classes, len(words))
                    by_word = distance(np.bincount(place[word_bins(words)], minlength=COMMON + 1), common, len(words))
                failed = counts[0] < least_words or 2 * counts[4] > counts[0]
                good = not failed and (by_class or 0) <= class_limit and (by_word or 0) <= word_limit
                rows.append((*counts, by_class, by_word, failed, good))
            return [list(column) for column in zip(*rows, strict=True)] or [[]] * 9

        return measure

    renamed = docs.withColumns({"_lang": F.col(lang).cast("string"), "_text": F.col(text)})
    new = f"{COUNTS}, class_distance double, word_distance double, base_failed boolean, kept boolean"
    return measure_texts(renamed, ["_lang", "_text"], keep, new, make)
