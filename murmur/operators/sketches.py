"""Bounded-memory summaries: Misra-Gries heavy hitters, mergeable across partitions.

A Misra-Gries summary with ``k`` counters undercounts any item by at most
N / (k + 1) and never overcounts.  Summaries merge by adding counters and
subtracting the (k + 1)-th largest value (Agarwal et al., "Mergeable
Summaries", 2012), which keeps the same bound for the union.  Spark builds
one summary per partition and group in a single pass (``mapInPandas``), then
merges each group's summaries (``applyInPandas``) in steps of ``FAN_IN``, so a
merge sees at most ``FAN_IN * (k + 1)`` rows however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Summaries that one task merges.
FAN_IN = 64


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k + 1)-th largest and drop non-positive ones."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c - cut > 0}


def heavy_hitters(rows: DataFrame, group: str, item: str, k: int, share: float) -> DataFrame:
    """Items whose Misra-Gries estimate reaches ``share`` of their group's rows.

    Returns ``(group, item, count)`` with ``count`` the estimate (never above
    the exact count, at most N / (k + 1) below it).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        totals: dict = {}
        for pdf in batches:
            for (g, key), c in pdf.groupby([group, item], sort=False).size().items():
                s = summaries.setdefault(g, {})
                s[key] = s.get(key, 0) + int(c)
                totals[g] = totals.get(g, 0) + int(c)
            for g in list(summaries):
                summaries[g] = _reduce(summaries[g], k)
        part = TaskContext.get().partitionId()
        out = [(g, key, c, 0, part) for g, s in summaries.items() for key, c in s.items()]
        out += [(g, None, 0, n, part) for g, n in totals.items()]
        yield pd.DataFrame(out, columns=columns)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        g, part = pdf[group].iloc[0], int(pdf["part"].iloc[0]) // FAN_IN
        items = pdf[pdf[item].notna()].groupby(item)["count"].sum().to_dict()
        merged = _reduce({key: int(c) for key, c in items.items()}, k)
        out = [(g, key, c, 0, part) for key, c in merged.items()] + [(g, None, 0, int(pdf["total"].sum()), part)]
        return pd.DataFrame(out, columns=columns)

    columns = [group, item, "count", "total", "part"]
    schema = f"{group} string, {item} string, count long, total long, part long"
    merged, left = rows.mapInPandas(summarize, schema), rows.rdd.getNumPartitions()
    while True:
        merged = merged.groupBy(group, F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, schema)
        left = -(-left // FAN_IN)
        if left <= 1:
            break
    rows_of_group = F.max("total").over(Window.partitionBy(group))
    return merged.withColumn("rows", rows_of_group).where(
        F.col(item).isNotNull() & (F.col("count") >= share * F.col("rows"))
    ).select(group, item, "count")
