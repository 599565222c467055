"""Token-id files: documents in id order, packed as patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK``.  A block stores its minimum and, for
each id, the difference in as many bits as most of its differences need; the
few larger ones keep their low bits in place and their high bits in an
exception list.  An index of block starts lets a reader decode any block alone.

A file row holds a segment: whole documents, their ids and lengths, and the
packed ids as bytes.  The rows are Parquet, so Spark writes them to any shared
store, and a lost or repeated task leaves no partial or double data.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, batches_by_size

BLOCK = 128
# Of a block's differences, the share that must fit its width.
FIT = 0.95
SEGMENT_TOKENS = 1 << 18

SEGMENTS = "shard int, segment int, start bigint, doc_ids array<bigint>, lengths array<int>, packed binary"


def _widths(differences: np.ndarray) -> np.ndarray:
    """Bits that hold the ``FIT`` quantile of each row."""
    at = int(np.ceil(FIT * BLOCK)) - 1
    return np.frexp(np.partition(differences, at, axis=1)[:, at].astype(np.float64))[1].astype(np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """Layout, little-endian: counts of ids and exceptions (u32); per block minimum (u32), start (u32, in
    words of the body) and width (u8); per exception its place and high bits (u32 each); the body (u64)."""
    blocks = -(-len(ids) // BLOCK)
    table = np.empty((blocks, BLOCK), np.uint32)
    table.reshape(-1)[: len(ids)] = ids
    if len(ids) % BLOCK:
        table.reshape(-1)[len(ids) :] = ids[-1]
    least = table.min(axis=1, initial=np.iinfo(np.uint32).max)
    table -= least[:, None]
    width = _widths(table) if blocks else np.zeros(0, np.uint8)
    high = table >> width[:, None]
    where = np.flatnonzero(high)
    starts = np.cumsum(width * 2, dtype=np.uint32) - width * 2
    body = np.zeros(int(width.sum(dtype=np.int64)) * 2, np.uint64)
    for bits in map(int, np.unique(width[width > 0])):
        rows = np.flatnonzero(width == bits)
        values = np.ascontiguousarray(table[rows].T).astype(np.uint64) & np.uint64((1 << bits) - 1)
        words = np.zeros((2 * bits, len(rows)), np.uint64)
        for j in range(BLOCK):
            word, shift = divmod(j * bits, 64)
            words[word] |= values[j] << np.uint64(shift)
            if shift + bits > 64:
                words[word + 1] |= values[j] >> np.uint64(64 - shift)
        body[starts[rows][:, None] + np.arange(2 * bits)] = words.T
    head = np.array([len(ids), len(where)], "<u4")
    parts = (head, least.astype("<u4"), starts.astype("<u4"), width, where.astype("<u4"), high.reshape(-1)[where].astype("<u4"), body.astype("<u8"))
    return b"".join(p.tobytes() for p in parts)


def unpack_ids(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` up to, not including, ``last`` (default: all)."""
    n, exceptions = np.frombuffer(packed, "<u4", 2)
    blocks, at = -(-int(n) // BLOCK), 8

    def read(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(packed, kind, count, at)
        at += values.nbytes
        return values

    least, starts, width = read("<u4", blocks), read("<u4", blocks), read("u1", blocks)
    where, high = read("<u4", int(exceptions)), read("<u4", int(exceptions))
    body = np.frombuffer(packed[at:], "<u8")
    last = blocks if last is None else min(last, blocks)
    table = np.zeros((max(last - first, 0), BLOCK), np.uint32)
    for bits in map(int, np.unique(width[first:last])):
        rows = np.flatnonzero(width[first:last] == bits)
        words = np.ascontiguousarray(body[starts[first + rows][:, None] + np.arange(2 * bits)].T)
        values = np.zeros((BLOCK, len(rows)), np.uint32)
        for j in range(BLOCK if bits else 0):
            word, shift = divmod(j * bits, 64)
            value = words[word] >> np.uint64(shift)
            if shift + bits > 64:
                value |= words[word + 1] << np.uint64(64 - shift)
            values[j] = value & np.uint64((1 << bits) - 1)
        table[rows] = values.T
    flat = table.reshape(-1)
    here = (where >= first * BLOCK) & (where < last * BLOCK)
    flat[where[here] - first * BLOCK] |= high[here] << width[where[here] // BLOCK]
    table += least[first:last, None]
    return flat[: int(n) - first * BLOCK]


class KnownIds:
    """Ids of strings, as bytes, in Arrow arrays, which take a fraction of the time and memory of Python objects.

    When more than ``most`` strings were met since the store was last cleaned, all others are forgotten.
    """

    def __init__(self, most: int) -> None:
        # The empty string has no ids.
        self.most, self.strings, self.ids, self.met = most, pa.array([""]), pa.array([b""], pa.large_binary()), np.ones(1, bool)

    def add(self, strings: pa.Array, ids: pa.Array) -> None:
        self.strings, self.ids = pa.concat_arrays([self.strings, strings]), pa.concat_arrays([self.ids, ids])
        self.met = np.append(self.met, np.ones(len(strings), bool))

    def runs(self, lists: pa.ListArray, learn: Callable[[list[str]], object]) -> pa.Array:
        """The ids of each list's strings, one after the other; ``learn`` adds strings that are not known, in their order."""
        asked = lists.flatten().dictionary_encode()
        at = np.array(pc.fill_null(pc.index_in(asked.dictionary, self.strings), -1))
        if (at < 0).any():
            new = asked.dictionary.filter(pa.array(at < 0))
            at[at < 0] = np.arange(len(self.strings), len(self.strings) + len(new))
            learn(new.to_pylist())
        self.met[at] = True
        each = self.ids.take(pa.array(at)).take(asked.indices)
        if self.met.sum() > self.most:
            self.strings, self.ids = (x.filter(pa.array(self.met)) for x in (self.strings, self.ids))
            self.met = np.arange(len(self.strings)) == 0
        ends = np.frombuffer(each.buffers()[1], np.int64, len(each) + 1)[lists.offsets.to_numpy()]
        return pa.Array.from_buffers(each.type, len(lists), [None, pa.py_buffer(ends), each.buffers()[2]])


class WordEncoder:
    """Ids of each text's words, as bytes; every distinct word is worked out once.

    For BPE tokenizers that drop white space, fold case, cut words by one
    pattern and mark the last token of each piece, so that a text's ids are
    those of its pieces in turn.  Only new pieces of new words go through the
    merges.  Words with other than Latin-1 characters, or with the name of a
    special token, are encoded whole.
    """

    MOST = 100_000
    # Pieces merged at once.
    RUN = 2_000

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.odd = "|".join([r"[^!-~\x{a1}-\x{ff}]", *(re.escape(t["content"]) for t in rules["added_tokens"])])
        vocabulary = self.whole.get_vocab()
        self.is_last = np.array([t.endswith(rules["model"]["end_of_word_suffix"]) for t in sorted(vocabulary, key=vocabulary.get)])
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.pieces, self.words = KnownIds(self.MOST), KnownIds(self.MOST)

    def merge(self, pieces: list[str]) -> None:
        runs = (" ".join(pieces[at : at + self.RUN]) for at in range(0, len(pieces), self.RUN))
        ids = np.concatenate([np.array(self.merges.encode_batch_fast([run], add_special_tokens=False)[0].ids, "<u4") for run in runs])
        ends = np.append(0, 4 * np.flatnonzero(self.is_last[ids]) + 4)
        self.pieces.add(pa.array(pieces, pa.string()), pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)]))

    def learn(self, new: list[str]) -> None:
        words = pa.array(new, pa.string())
        odd = pc.match_substring_regex(words, self.odd)
        plain = pc.utf8_lower(pc.if_else(odd, "", words))
        mixed = pc.match_substring_regex(plain, r"\PL")
        cut = pc.replace_substring_regex(plain.filter(mixed), self.pattern, r"\0 ")
        ids = self.pieces.runs(pc.split_pattern(pc.replace_with_mask(plain, mixed, cut), " "), self.merge)
        whole = self.whole.encode_batch_fast(words.filter(odd).to_pylist(), add_special_tokens=False)
        self.words.add(words, pc.replace_with_mask(ids, odd, pa.array([np.array(e.ids, "<u4").tobytes() for e in whole], ids.type)))

    def encode(self, texts: list[bytes], end: bytes) -> list[bytes]:
        """The ids of every text, little-endian u32, each followed by ``end``."""
        ids = self.words.runs(pc.ascii_split_whitespace(pa.array(texts, pa.string())), self.learn)
        found = [i + end for i in ids.to_pylist()]
        del ids
        pa.default_memory_pool().release_unused()  # workers live on, and share their machine's memory
        return found


@cache
def word_encoder(path: str) -> WordEncoder:
    """One per worker process, so that its tasks share what it has learned."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Writes the ids of all texts in ascending order of ``doc_id``, null first.

    Each document ends with ``end_id``; a null or empty text has only that.
    Repeated ids stay, ordered by their texts.  ``tokenizer`` is a local path
    on every worker.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        shard, segment, start = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        parts: list[bytes] = []

        def packed() -> pa.RecordBatch:
            row = {"shard": shard, "segment": segment, "start": start, "doc_ids": ids, "lengths": [len(p) // 4 for p in parts],
                   "packed": pack_ids(np.frombuffer(b"".join(parts), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches_by_size(batches, "text"):
            for name, part in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch_texts(batch, "text"), end), strict=True):
                ids.append(name)
                parts.append(part)
                size += len(part) // 4
                if size >= SEGMENT_TOKENS:
                    yield packed()
                    ids, parts, segment, start, size = [], [], segment + 1, start + size, 0
        if parts:
            yield packed()

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("packed", pa.binary())])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    in_order.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, decoded from the files.

    ``start`` counts the ids of all documents before it.  Shards are few, so
    one short window adds up their lengths.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    length = lambda: F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = files.groupBy("shard").agg(F.sum(length()).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # workers live on, and all texts are encoded by now
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = unpack_ids(row["packed"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                checks = [crc32(ids[a:b].astype("<u4").data) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                     pa.array(row["lengths"], pa.int64()), pa.array(checks, pa.int64())], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    decoded = files.mapInArrow(documents, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return decoded.join(shards, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
