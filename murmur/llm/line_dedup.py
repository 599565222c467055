"""Line deduplication: a line stays out if an earlier one equals it but for one word.

Lines compare by their words, A-Z folded.  Two lines within one edit are equal
once the edited word is deleted, so each line emits the hashes of all its
variants with a word missing, and grouping equal hashes finds its neighbours:

* same length, same word deleted: the lines differ in that word at most;
* a variant that equals a whole line: one word was added.

Both prove the edit distance, so a group needs its earliest lines only, never
its pairs.  A single edit leaves the first or the last half of a line as it
was.  Lines that share neither half with another line have no neighbour and
emit nothing; a bit table of fixed size, which can only err by emitting more,
tells which they are.

Short lines often differ in one word by chance, so only their exact repeats
count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, measure_texts
from murmur.operators.marks import mapped
from murmur.session import materialize

BITS = 26  # log2 of the bit table's size: 8 MB

SAME_LENGTH, LONGER, WHOLE = range(3)
LINES = "array<struct<line:int,hash:bigint,variants:array<struct<key:bigint,role:int>>>>"


def _hash(words: bytes, seed: int = 0) -> int:
    value = xxhash.xxh3_64_intdigest(words, seed)
    return value - (1 << 64) if value >> 63 else value


def halves(words: list[bytes]) -> set[int]:
    """Hashes of first and last halves, of both lengths that a neighbour's half may have."""
    sizes = {len(words) // 2, (len(words) - 1) // 2}
    return {h for k in sizes for h in (_hash(b" ".join(words[:k]), 2 * k), _hash(b" ".join(words[len(words) - k :]), 2 * k + 1))}


def variants(words: list[bytes]) -> list[tuple[int, int]]:
    line, start = b" ".join(words), 0
    found = [(_hash(line, 1), WHOLE)]
    for i, word in enumerate(words):
        end = start + len(word) + 1
        rest = line[:start] + line[end:] if end <= len(line) else line[: max(start - 1, 0)]
        found += [(_hash(rest, i + 2), SAME_LENGTH), (_hash(rest, 1), LONGER)]
        start = end
    return list(dict.fromkeys(found))


def lines_with_words(text: bytes) -> list[tuple[int, list[bytes]]]:
    return [(i, words) for i, line in enumerate(text.lower().split(b"\n")) if (words := line.split())]


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_words: int = 5) -> DataFrame:
    """``(row, lines)``: the numbers, from 0, of each document's lines that an earlier line makes redundant.

    Documents come in the order of their id, null last, then of a hash;
    ``row`` is a hash of id and text, and repeated rows count once.  Lines
    under ``least_words`` words are redundant only if an earlier one has the
    same words; lines without words never are.
    """
    rows = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"), F.xxhash64(doc_id, text).alias("row"))

    def half_keys(batch: pa.RecordBatch) -> list[list]:
        seen: dict[tuple[bytes, ...], None] = {}
        for t in batch_texts(batch, "_text"):
            seen.update(dict.fromkeys(tuple(words) for _, words in lines_with_words(t) if len(words) >= least_words))
        pairs = [{"half": h, "hash": _hash(b" ".join(words))} for words in seen for h in halves(list(words))]
        return [[pairs] + [None] * (batch.num_rows - 1)]

    halved = measure_texts(rows, ["_text"], [], "pairs array<struct<half:bigint,hash:bigint>>", lambda: half_keys)
    shared = halved.select(F.inline("pairs")).groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).filter("a < b")
    place = F.pmod("half", F.lit(1 << BITS))
    words = shared.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(half, {1 << BITS}) % 64 as int))")).alias("bits"))
    table = np.zeros(1 << BITS - 6, np.int64)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy()

    def lines(batch: pa.RecordBatch) -> list[list]:
        has = lambda h: int(table[(h % (1 << BITS)) >> 6]) >> (h % 64) & 1
        return [[
            [(i, _hash(b" ".join(words)), variants(words) if len(words) >= least_words and any(map(has, halves(words))) else []) for i, words in lines_with_words(t)]
            for t in batch_texts(batch, "_text")
        ]]

    hashed = materialize(measure_texts(rows, ["_text"], ["_doc", "row"], f"lines {LINES}", lambda: lines))
    at = F.struct(F.col("_doc").isNull().alias("unnamed"), "_doc", "row", "line")
    each = hashed.select("_doc", "row", F.inline("lines")).select("row", "line", "hash", "variants", at.alias("at"))
    first = each.groupBy("hash").agg(F.min("at").alias("at"), F.first("variants").alias("variants"))
    every = materialize(first.filter(F.size("variants") > 0).select("hash", "at", F.inline("variants").alias("row", "role")))
    # Most variants are those of one line.  Only the others are shuffled with their places.
    same, longer, whole = (F.count_if(F.col("role") == r) for r in range(3))
    near = materialize(mapped(every, every.groupBy("row").agg(((same > 1) | (longer > 0) & (whole > 0)).alias("met")).filter("met"), "left_semi"))
    earliest = near.groupBy("row").agg(*(F.min(F.when(F.col("role") == r, F.col("at"))).alias(f"at{r}") for r in range(3)))
    before = F.when(F.col("role") == SAME_LENGTH, F.col("at0")).when(F.col("role") == LONGER, F.col("at2")).otherwise(F.col("at1"))
    redundant = near.join(earliest, "row").filter(before < F.col("at")).select("hash").distinct().withColumn("near", F.lit(True))

    repeated = first.select("hash", F.col("at").alias("first")).join(redundant, "hash", "left")
    out = each.select("row", "line", "hash", "at").join(repeated, "hash").filter(F.col("near") | (F.col("at") > F.col("first")))
    return out.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_words: int = 5) -> DataFrame:
    """``docs`` with redundant lines taken out of the text, and their number in ``dropped_lines``."""
    found = repeated_lines(docs, text, doc_id, least_words)
    keyed = docs.withColumn("_row", F.xxhash64(doc_id, text)).join(found.select(F.col("row").alias("_row"), "lines"), "_row", "left")
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("lines", i))
    columns = [F.when(F.col("lines").isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(f"`{c}`")
               for c in docs.columns if c != "dropped_lines"]
    return keyed.select(*columns, F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0)).alias("dropped_lines"))
