"""Whole texts in Arrow batches: the shared way from a document table to Python and back.

A text is seen as its UTF-8 bytes, so lower-casing A-Z and splitting at the
six ASCII white-space bytes are single C calls.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD = r"[^\x20\x09-\x0D]+"

Columns = list[list | pa.Array]


def measure_texts(
    docs: DataFrame, reads: list[str], keep: list[str], new: str, make: Callable[[], Callable[[pa.RecordBatch], Columns]]
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the columns of the DDL string ``new``.

    ``make`` runs once per task and returns a function from a batch with the
    columns ``reads`` and ``keep`` to one list or array per new column.  A
    kept column that has the name of a new one gives way to it.
    """
    added = T.StructType.fromDDL(new)
    kept = [c for c in keep if c not in added.fieldNames()]
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(schema)
    types = list(arrow.types)[len(kept) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(measure(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + arrays, schema=arrow)

    return docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*kept, *reads]))).mapInArrow(run, schema)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that only these are held as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def batches_by_size(batches: Iterator[pa.RecordBatch], text: str, most: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows, in runs of at most ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            last = max(int(np.searchsorted(ends, before + most, "right")), at + 1)
            yield batch.slice(at, last - at)
            at = last


def batch_texts(batch: pa.RecordBatch, text: str) -> list[bytes]:
    return [x or b"" for x in batch.column(text).cast(pa.binary()).to_pylist()]


def is_held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """True for the documents kept out of training: crc32 of the id as text, modulo ``folds``."""
    crc = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return crc % folds == fold
