"""Alignment of two tokenizers' tokens over a corpus: which ids stand for the same bytes, and how often.

Rows are first brought down to distinct texts, compared in full, each with its
number of copies.  So every text is encoded and aligned once, and its pairs
count once for each copy.  ``text_key`` leads from a row back to its text.

Both tokenizers cut the same bytes.  Where two tokens' byte ranges overlap they
are linked; where both end at the same byte a group of tokens ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, small_batches
from murmur.session import materialize

# Id pairs that every worker holds in memory, at most; the links of all others are joined.
MEMORY_PAIRS = 500_000
ALIGNED = ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
ALIGNED_TYPES = list(zip(ALIGNED, ["binary", "bigint", "bigint", "bigint", "bigint", "bigint", "string", "binary"], strict=True))


class ByteLevelTokens:
    """A byte-level BPE file of the tokenizers library; texts get a leading space."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Printable bytes stand for themselves, the others, in order, for the letters that follow.
        letters = sorted(ByteLevel.alphabet())
        byte = {c: ord(c) for c in letters if ord(c) < 256}
        byte |= dict(zip(letters[len(byte) :], sorted(set(range(256)) - set(byte.values())), strict=True))
        vocabulary = self.tokenizer.get_vocab()
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, at in vocabulary.items():
            self.pieces[at] = bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class SentencePieces:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.pieces = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.model.id_to_piece(list(range(size))))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def text_key(text: str = "text") -> Column:
    """Stands for a text where texts are joined; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256))


def _spread(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Aligner:
    """Alignments of texts, put together from those of their words.

    A space after a mark or letter always starts a new token on both sides, so
    a text is cut there, and every distinct word is aligned once.  When the store
    is full, only words met again since it last was, and those of the texts at
    hand, stay.  Where a tokenizer changes a word, the text is aligned as a whole.
    """

    MOST = 100_000
    # Words aligned at once.
    RUN = 10_000
    cut = staticmethod(re.compile(r"(?<=\S) (?!\Z)").split)
    has_runs = staticmethod(re.compile(r"(?:\A|\s) | \Z").search)

    def __init__(self, a: str, b: str) -> None:
        self.sides = [SentencePieces(path) if path.endswith(".model") else ByteLevelTokens(path) for path in (a, b)]
        self.lengths = [np.fromiter(map(len, x.pieces), np.int64) for x in self.sides]
        most = max(len(x.pieces) for x in self.sides)
        # An id as shown after another of its group, as a group's first, and as its first on the other side.
        self.names = [b"%s%d" % (mark, i) for mark in (b",", b";", b"|") for i in range(most)]
        self.most = most
        self.places: dict[str, int] = {}
        self.met: set[str] = set()
        self.groups: list[bytes] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both sides, groups and links of each word
        self.starts = np.zeros(0, np.int64)
        self.links = np.zeros(0, "<u8")

    def keep(self, words: list[str]) -> None:
        """Forgets all other words."""
        at = np.array([self.places[w] for w in words], np.int64)
        self.places, self.groups = dict(zip(words, range(len(words)))), [self.groups[i] for i in at]
        self.links = self.links[_spread(self.sizes[at, 3], self.starts[at])]
        self.sizes = self.sizes[at]
        self.starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]

    def encode(self, words: list[str]) -> tuple[list[list[int]], np.ndarray]:
        """Ids of both sides end to end, and each word's bytes with its space; none where a side changes the word."""
        flat: list[list[int]] = [[], []]
        sizes = np.array([len(w.encode()) + 1 for w in words])
        joined = [i for i, w in enumerate(words) if w and not w[-1].isspace()]
        blocks = [joined[i : i + 1000] for i in range(0, len(joined), 1000)] + [[i] for i in set(range(len(words))).difference(joined)]
        order = []
        while blocks:
            block = blocks.pop()
            text = " ".join(words[i] for i in block)
            ids = [x.encode([text])[0] for x in self.sides]
            if text and all(b"".join(map(x.pieces.__getitem__, found)) == b" " + text.encode() for x, found in zip(self.sides, ids, strict=True)):
                for side in (0, 1):
                    flat[side] += ids[side]
            elif len(block) > 1:
                blocks += [block[: len(block) // 2], block[len(block) // 2 :]]
                continue
            else:
                sizes[block] = 0
            order += block
        words[:] = [words[i] for i in order]
        return flat, sizes[order]

    def learn(self, words: list[str]) -> None:
        for i in range(0, len(words), self.RUN):
            self._learn(words[i : i + self.RUN])

    def _learn(self, words: list[str]) -> None:
        flat, sizes = self.encode(words)
        ids, word_ends = [np.array(f, np.int64) for f in flat], np.cumsum(sizes)
        ends = np.zeros((2, int(word_ends[-1])), bool)
        for side in (0, 1):
            ends[side, np.cumsum(self.lengths[side][ids[side]]) - 1] = True
        cuts = np.flatnonzero(ends.any(axis=0))
        ends = ends[:, cuts]
        passed = np.cumsum(ends, axis=1)  # tokens that end at or before each cut
        link = [ids[side][passed[side] - ends[side]] for side in (0, 1)]
        both = ends.all(axis=0)
        groups = np.cumsum(both)
        # Tokens in the order of their groups, the first side's before the second's.
        keys = np.concatenate([2 * (groups - both)[ends[side]] + side for side in (0, 1)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.diff(keys, prepend=-1) != 0
        names = list(map(self.names.__getitem__, (np.concatenate(ids)[order] + self.most * (first * (1 + keys % 2))).tolist()))
        at = np.searchsorted(cuts, word_ends)
        totals = np.concatenate([[[0] * 4], np.column_stack([passed.T, groups, np.arange(1, len(cuts) + 1)])])[at]
        before = len(self.links)
        new = np.diff(totals, axis=0, prepend=[[0] * 4])
        name_ends = totals[:, 0] + totals[:, 1]
        self.places.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words)), strict=True))
        self.groups += [b"".join(names[s:e]) for s, e in zip([0, *name_ends.tolist()], name_ends.tolist())]
        self.sizes = np.concatenate([self.sizes, new])
        self.starts = np.concatenate([self.starts, before + totals[:, 3] - new[:, 3]])
        self.links = np.concatenate([self.links, (link[0] | link[1] << 32).astype("<u8")])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """Per text: numbers of tokens of both sides, groups and links; the groups shown; the links as bytes."""
        split = [self.cut(t) if self.has_runs(t) else t.split(" ") for t in texts]
        seen = set().union(*split)
        if len(self.places) > self.MOST:
            self.keep(list(self.met.union(seen).intersection(self.places)))
            self.met = set()
        self.met |= seen.intersection(self.places)
        if new := list(seen.difference(self.places)):
            self.learn(new)
        place = self.places.__getitem__
        words = [np.fromiter(map(place, s), np.int64, len(s)) for s in split]
        changed = [i for i, w in enumerate(words) if not self.sizes[w, 0].all()]
        if changed:
            if new := list({texts[i] for i in changed}.difference(self.places)):
                self.learn(new)
            for i in changed:
                words[i] = np.array([place(texts[i])])
        every = np.concatenate(words)
        ends = np.cumsum(list(map(len, words)))
        totals = np.concatenate([[[0] * 4], np.cumsum(self.sizes[every], axis=0)])[np.concatenate([[0], ends])]
        links = self.links[_spread(self.sizes[every, 3], self.starts[every])].tobytes()
        to = (8 * totals[:, 3]).tolist()
        shown = [b"".join(map(self.groups.__getitem__, w.tolist()))[1:] for w in words]
        return np.diff(totals, axis=0), shown, [links[s:e] for s, e in zip(to, to[1:])]


@cache
def aligner(a: str, b: str) -> Aligner:
    """One per worker process, so that its tasks share what it has learned."""
    return Aligner(a, b)


def align_texts(docs: DataFrame, a: str, b: str, text: str = "text") -> DataFrame:
    """Per distinct text: how the tokens of ``a`` and ``b`` line up.

    ``a`` and ``b`` are tokenizer files, local on every worker: a sentencepiece
    model by its suffix ``.model``, else a byte-level BPE file.  Tokens are those
    of a space and the text.  The columns are ``text_key``, ``copies``, the
    numbers ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``groups`` such as
    ``a1,a2|b1;a3|b2,b3``, and ``links``: the ids ``a`` and ``b`` of each link in turn,
    as little-endian unsigned 32-bit integers.  Null and empty texts, and texts that
    either tokenizer changes, have no tokens.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = aligner(a, b)
        for batch in small_batches(batches, 300):
            sizes, groups, links = pair.align([t.decode(errors="replace") for t in batch_texts(batch, "text")])
            kept = [batch.column(c) for c in ("text_key", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *map(pa.array, sizes.T), pa.array(groups, pa.binary()).cast(pa.string()), pa.array(links, pa.binary())], ALIGNED
            )

    whole = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    distinct = whole.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("text_key", text_key())
    return distinct.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in ALIGNED_TYPES))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)`` per linked id pair: its links in all copies of all texts, and whether no other ``a`` has more with ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # workers live on, and all texts are aligned by now
        for batch in small_batches(batches, 1000):
            links = batch.column("links").to_pylist()
            keys, at = np.unique(np.frombuffer(b"".join(links), "<u8"), return_inverse=True)
            copies = np.repeat(batch.column("copies").to_numpy(), [len(x) // 8 for x in links])
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, at, copies)
            yield pa.RecordBatch.from_arrays([pa.array((keys & 0xFFFFFFFF).astype(np.int64)), pa.array((keys >> 32).astype(np.int64)), pa.array(counts)], ["a", "b", "count"])

    parts = aligned.select("copies", "links").mapInArrow(run, "a bigint, b bigint, count bigint")
    pairs = parts.groupBy("a", "b").agg(F.sum("count").alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, pairs: DataFrame, memory_pairs: int = MEMORY_PAIRS) -> DataFrame:
    """``(text_key, n_best, count_sum)`` per text with links: how many are of a best pair, and the sum of their pairs' counts.

    Pairs that make up at least one in ``memory_pairs`` of all links, so at most
    that many, are looked up in memory.  Links of rarer ones are joined with
    ``pairs``.  Pass written tables: both are read more than once.
    """
    total = pairs.agg(F.sum("count")).first()[0] or 0
    key = F.col("a") + F.shiftleft("b", 32)
    frequent = F.col("count") * memory_pairs >= total
    known = pairs.filter(frequent).select(key.alias("key"), "count", "best").toPandas().sort_values("key")
    # The last place stands for all other pairs.
    keys = np.append(known["key"].to_numpy(np.int64), np.iinfo(np.int64).max)
    counts, best = np.append(known["count"].to_numpy(np.int64), 0), np.append(known["best"].to_numpy(bool), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            links = batch.column("links").to_pylist()
            wanted = np.frombuffer(b"".join(links), "<i8")
            at = np.searchsorted(keys, wanted)
            found = keys[at] == wanted
            ends = np.cumsum([len(x) // 8 for x in links])
            sums = []
            for values in (best[at] & found, np.where(found, counts[at], 0), ~found):
                before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], ends])]
                sums.append(np.diff(before))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums[2])]), pa.int32()), pa.array(wanted[~found]))],
                ["text_key", "n_best", "count_sum", "rare"],
            )

    schema = "text_key binary, n_best bigint, count_sum bigint, rare array<bigint>"
    scored = materialize(aligned.filter("n_a > 0").select("text_key", "links").mapInArrow(run, schema))
    others = pairs.filter(~frequent).select(key.alias("key"), F.col("best").cast("long").alias("n_best"), F.col("count").alias("count_sum"))
    joined = scored.select("text_key", F.explode("rare").alias("key")).join(others, "key").select("text_key", "n_best", "count_sum")
    parts = scored.select("text_key", "n_best", "count_sum").unionByName(joined)
    return parts.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
