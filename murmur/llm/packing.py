"""Packed training sequences: all documents' ids end to end, cut into windows of one length.

The first pass encodes every document and writes its ids with the number of
ids before it in its partition.  A prefix sum over the partitions' totals, one
row each, turns those into places in the whole stream.  The second pass cuts
the stream into fixed windows.  Each window carries boundary records that tell
which part of which document lies where.  Only the last window can be short.

No ids are shuffled but those of windows that reach over the edge of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, batches_by_size, small_batches
from murmur.llm.token_files import word_encoder
from murmur.session import staged

RECORD = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "offset": pa.int64()}
RECORDS = "array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
WINDOWS = f"sequence_id bigint, offset bigint, ids binary, records {RECORDS}, whole boolean"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(part, doc_id, start, ids)``: each document's ids as bytes, and how many ids its partition has before it."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches_by_size(batches, "text"):
            encoded = encoder.encode(batch_texts(batch, "text"), end)
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(encoded), part, np.int32)), batch.column("doc_id"), pa.array(before + ends[:-1]), pa.array(encoded)],
                ["part", "doc_id", "start", "ids"],
            )
            before += int(ends[-1])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(encode, "part int, doc_id bigint, start bigint, ids binary")


def cut_windows(starts: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray, ids: bytes, width: int) -> pa.RecordBatch:
    """Windows of a gapless run of documents that begin at ``starts`` in the whole stream; those at its ends may be parts."""
    first, last = int(starts[0]), int(starts[-1] + lengths[-1])
    edges = np.concatenate([[first], np.arange(first // width + 1, -(-last // width)) * width, [last]])
    pieces = np.union1d(starts, edges[:-1])
    doc = np.searchsorted(starts, pieces, "right") - 1
    values = [doc_ids.take(pa.array(doc)), pieces - starts[doc], np.diff(np.append(pieces, last)), lengths[doc], pieces % width]
    records = pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, RECORD.values(), strict=True)], list(RECORD))
    return pa.RecordBatch.from_arrays(
        [pa.array(edges[:-1] // width), pa.array(edges[:-1] % width), pa.array([ids[4 * (a - first) : 4 * (b - first)] for a, b in zip(edges, edges[1:])]),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(pieces, edges), pa.int32()), records), pa.array(np.diff(edges) == width)],
        ["sequence_id", "offset", "ids", "records", "whole"],
    )


def write_sequences(
    docs: DataFrame, path: str, tokenizer: str, width: int = 4096, end_id: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Packs all texts into sequences of ``width`` ids under ``path``; ``read_sequences`` reads them.

    ``end_id`` follows every document, so a null or empty text still has one
    id.  Documents keep the order in which Spark reads them; repeated rows and
    null ids stay.  Other columns are ignored, whatever their names.
    ``tokenizer`` is a local path on every worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # workers live on, and all texts are encoded by now
        for batch in small_batches(batches, 2000):
            ids = batch.column("ids").to_pylist()
            starts, lengths = batch.column("start").to_numpy(), np.array([len(i) // 4 for i in ids])
            breaks = np.flatnonzero(starts[1:] != starts[:-1] + lengths[:-1]) + 1
            for a, b in zip([0, *breaks], [*breaks, len(starts)], strict=True):
                yield cut_windows(starts[a:b], batch.column("doc_id").slice(a, b - a), lengths[a:b], b"".join(ids[a:b]), width)

    with staged(encode_documents(docs, tokenizer, end_id, text, doc_id)) as encoded:
        totals = encoded.groupBy("part").agg(F.max(F.col("start") + F.length("ids") / 4).cast("long").alias("n"))
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        placed = encoded.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")
        placed.mapInArrow(cut, WINDOWS).write.partitionBy("whole").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """``(sequence_id, ids, records)`` per sequence.

    ``ids`` are little-endian unsigned 32-bit integers.  A record has a piece's ``doc_id``, its ``start`` in that document, its
    ``length``, the document's number of ids, and its ``offset`` in the
    sequence.  Windows written in parts are put together here.
    """
    windows = spark.read.schema(WINDOWS).parquet(path)
    parts = windows.filter("NOT whole").groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "records"))).alias("parts"))
    joined = parts.select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"), F.flatten("parts.records").alias("records"))
    return windows.filter("whole").select("sequence_id", "ids", "records").unionByName(joined)
