"""N-gram Jaccard join: documents whose word shingles overlap enough, by a prefix tree of ordered sets.

Equal sets are one set from the start.  Similar sets have a search key in
common, and equal keys lead to small groups that contain every link.  The
similarity asked for decides what the keys are:

* From ``PARTS_FROM`` %, similar sets differ in few shingles.  Cut into more
  parts than that, by hash, they have a part in common, and its seven or so
  shingles tell texts apart.  At lower similarities the parts become too small.
* Below, a sample of each set's shingles, taken by hash, is put in one global
  order, rarest first.  Similar sets share one of their first few.  Most sets
  have too many shingles to themselves to get any key at all, and passages that
  many texts quote come last.  Sets of up to ``SAMPLE`` shingles are taken
  whole; in larger ones a link is missed with a chance below ``MISSED``, which
  is in the range of two different shingles having one 64-bit hash.

A group's sets are stored in a tree, rarest shingle first; a search walks it with the
misses so far and leaves a branch once they exceed what the sizes allow.  The
members of a large group are dealt into blocks, and a task joins two blocks,
so its memory has a bound.  Every link is found and counted, but a task returns
one row for each of its sets, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, measure_texts
from murmur.operators.graph_algorithms import connected_components
from murmur.operators.marks import mapped
from murmur.session import materialize

# Least similarity in % for the search by equal parts.
PARTS_FROM = 90
# Sizes of one class differ by at most this factor; classes share their number of parts.
CLASS_RATIO = 1.25
# Least number of shingles in the sample of a larger set, and the chance to miss one of its links.
SAMPLE = 64
MISSED = 1e-12
# Sets in a block.
BLOCK = 2_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, width: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``width`` words, A-Z folded; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(keys))
    runs = np.full(len(keys) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs + keys[k : len(keys) - width + 1 + k])
    return np.unique(runs)


def part_keys(shingles: np.ndarray, percent: int) -> list[int]:
    """Hashes of the set's parts, such that sets similar by ``percent`` have one in common.

    A set of ``n`` shingles and a larger similar one differ in at most
    ``n * (100 - percent) / percent`` of them.  Nearly empty parts say little;
    as many as there are parts to spare are left out.
    """
    n, mixed = len(shingles), _mix(shingles)
    own = int(np.log(n) / np.log(CLASS_RATIO) + 1e-9)
    keys: list[int] = []
    for size_class in (own, own - 1):
        largest = int(CLASS_RATIO ** (size_class + 1))
        if size_class < 0 or n * percent > 100 * largest:
            continue
        apart = largest * (100 - percent) // percent
        spare = (2 + apart // 20) if apart else 0
        parts = apart + 1 + spare
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, starts, sizes = np.unique(part[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(mixed[order], starts)
        if parts - len(found) + int((sizes < 2).sum()) <= spare:
            found, sums = found[sizes > 1], sums[sizes > 1]
        elif len(found) < parts:  # empty parts count as equal ones
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), found)
            found, sums = np.concatenate([found, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        keys.extend(_mix(sums + _mix(found + np.uint64(size_class << 32))).view(np.int64).tolist())
    return keys


def sampled(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The set's sample, and how many at its start are the sample to compare with larger sets.

    Sizes of one class differ by at most as much as those of similar sets, and
    sample the same range of hashes.  A set also takes part in the class below
    its own, whose range is wider.
    """
    order, ratio = _mix(shingles) >> np.uint64(12), 100 / percent
    own = int(np.log(len(shingles)) / np.log(ratio) + 1e-9)
    narrow, wide = (int(min(1.0, SAMPLE / ratio**c) * 2**52) for c in (own, own - 1))
    chosen = np.argsort(order)[: int((order < wide).sum())]
    return shingles[chosen], int((order < narrow).sum())


def similar_sets(sets: list[np.ndarray], percent: int, copies: list[int], sides: list[int] | None = None) -> tuple[list[int], list[int]]:
    """For each set, one that stands for all it is connected with, and the copies of the sets it is linked with.

    Links are between sides 0 and 1 only, where given.
    """
    every, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(every), np.int64)
    rank[np.lexsort((every, often))] = np.arange(len(every))
    bounds = np.cumsum([0] + [len(s) for s in sets])
    root, linked = list(range(len(sets))), [0] * len(sets)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    tree: dict = {}
    members: dict[int, frozenset[int]] = {}
    paths: dict[int, list[int]] = {}
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        mine = place[bounds[i] : bounds[i + 1]]
        shared = np.sort(rank[mine[often[mine] > 1]]).tolist()
        size = len(mine)
        alone = size - len(shared)  # in no other set, so missed by all
        if 100 * alone > (100 - percent) * size:
            continue
        own, most = frozenset(shared), (100 - percent) * size // 100
        stack = [(tree, 0)]
        while stack:
            node, missed = stack.pop()
            for token, below in node.items():
                misses = missed + (token not in own)
                if misses > most:
                    continue
                if isinstance(below, dict):
                    stack.append((below, misses))
                    continue
                for j in below:
                    if 100 * len(sets[j]) >= percent * size and (sides is None or sides[i] != sides[j]):
                        both = len(own & members[j])
                        if 100 * both >= percent * (size + len(sets[j]) - both):
                            root[find(i)] = find(j)
                            linked[i] += copies[j]
                            linked[j] += copies[i]
        members[i], paths[i] = own, shared
        _insert(tree, shared, i, paths)
    return [find(i) for i in range(len(sets))], linked


def _insert(tree: dict, path: list[int], i: int, paths: dict[int, list[int]]) -> None:
    """A branch with one path is kept as a leaf; it grows only as far as a second path follows it."""
    node = tree
    for depth, token in enumerate(path):
        below = node.get(token)
        if below is None:
            node[token] = [i]
            return
        if isinstance(below, list):
            other = paths[below[0]]
            if other == path:
                below.append(i)
                return
            rest = {other[depth + 1] if depth + 1 < len(other) else -1: below}
            node[token] = below = rest
        node = below
    node.setdefault(-1, []).append(i)


def shingle_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 90, width: int = 3) -> DataFrame:
    """``(row, doc_id, n_shingles, group, n_links)`` of every row.

    ``row`` is a hash of id and text.  Documents are linked if their shingles'
    Jaccard similarity is at least ``percent`` %, and links join groups;
    ``n_links`` counts the other rows that a row is linked with.  Repeated rows
    and equal texts are linked; null ids are allowed.  Texts that are null or
    have no words get no shingles, a null ``group`` and no links.
    """
    by_parts = percent >= PARTS_FROM

    def sign(batch: pa.RecordBatch) -> list[list]:
        sizes, names, keys, narrow, seen = [], [], [], [], set()
        for t in batch_texts(batch, "_text"):
            shingles = shingle_set(t, width)
            name = int(_mix(np.add.reduce(_mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None
            mine, n = [], None
            if name is not None and name not in seen:
                if by_parts:
                    mine = part_keys(shingles, percent)
                else:
                    chosen, n = sampled(shingles, percent)
                    mine = chosen.view(np.int64)
            sizes.append(len(shingles))
            names.append(name)
            keys.append(mine)
            narrow.append(n)
            seen.add(name)
        return [sizes, names, keys, narrow]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"), F.xxhash64(doc_id, text).alias("row"))
    new = "n_shingles bigint, name bigint, keys array<bigint>, narrow int"
    signed = materialize(measure_texts(rows, ["_text"], ["row", "doc_id"], new, lambda: sign))

    keyed = signed.select("name", F.explode("keys").alias("key")) if by_parts else _rare_shingles(signed, percent)
    named = signed.filter("name IS NOT NULL").groupBy("name").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    chosen = materialize(named.join(_in_blocks(_key_links(keyed)), "name"))
    joined = materialize(_join_blocks(_read_sets(rows, chosen, width), percent))
    groups = connected_components(joined.filter("name <> lead").select(F.col("name").alias("a"), F.col("lead").alias("b")))
    links = joined.groupBy("name").agg(F.sum("links").alias("links"))
    found = (
        named.join(links, "name", "left").join(groups.withColumnRenamed("id", "name"), "name", "left")
        .select("name", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).filter("n_links > 0")
    )
    return signed.join(found, "name", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component", "name").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _key_links(keyed: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all sets with an equal key, from ``(name, key)``.

    The least set with a key leads it.  A set and all that lead its keys are
    tied to the least of these, so sets with the same leads add one pair each.
    """
    leads = keyed.groupBy("key").agg(F.min("name").alias("lead"), F.max("name").alias("last")).filter("lead < last")
    led = keyed.join(leads, "key").groupBy("name").agg(F.collect_set("lead").alias("leads"))
    tied = F.explode(F.array_union("leads", F.array("name")))
    return led.select(tied.alias("a"), F.array_min("leads").alias("b")).filter("a <> b").distinct()


def _in_blocks(maybe: DataFrame) -> DataFrame:
    """``(name, component, blocks, block)``: the group of each set in the links ``maybe``, and its place there."""
    candidates = connected_components(materialize(maybe)).select(F.col("id").alias("name"), "component")
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return candidates.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))


def _read_sets(rows: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """``chosen`` and the ``shingles`` of its rows, whose texts are read again."""
    return measure_texts(
        mapped(rows.select("row", "_text"), chosen, "left_semi").join(chosen, "row"), ["_text"], [c for c in chosen.columns if c != "row"], "shingles array<bigint>",
        lambda: lambda batch: [[shingle_set(t, width).view(np.int64) for t in batch_texts(batch, "_text")]],
    )


def _rare_shingles(signed: DataFrame, percent: int) -> DataFrame:
    """``(name, key)``: the rarest sampled shingles of each set, one more than it may miss, without those that it has alone."""
    sets = signed.filter("narrow IS NOT NULL").select("name", "keys", "narrow", "n_shingles")
    each = sets.select("name", F.posexplode("keys").alias("at", "shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"), F.min("name").alias("a"), F.max("name").alias("b"))
    common = each.join(often.filter("a < b").select("shingle", "often"), "shingle")
    common = common.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("often", "shingle", "at"))).alias("common"))

    def rarest(sample: Column, shared: Column, size_class: Column) -> Column:
        share = (100 - percent) / 100
        chance = F.floor(sample * share + F.sqrt(sample * float(-np.log(MISSED) / 2)))  # Hoeffding's bound
        first = F.least(F.floor(F.col("n_shingles") * share + 1e-9), chance) + 1 - (sample - F.size(shared))
        return F.transform(F.slice(shared, 1, F.greatest(first, F.lit(0)).cast("int")), lambda x: F.xxhash64(x["shingle"], size_class))

    own = F.floor(F.log("n_shingles") / float(np.log(100 / percent)) + 1e-9)
    larger = rarest(F.col("narrow"), F.filter("common", lambda x: x["at"] < F.col("narrow")), own)
    smaller = rarest(F.size("keys"), F.col("common"), own - 1)
    return sets.join(common, "name").select("name", F.explode(F.concat(larger, smaller)).alias("key"))


def _join_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``(name, lead, links)`` of the linked sets in the candidate groups, two blocks at a time."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = sets.withColumn("other", other).select(
        "name", "copies", "shingles", "block", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def join(table: pa.Table) -> pa.Table:
        first = {name: k for k, name in enumerate(table["name"].to_pylist())}  # repeated rows count once
        chosen = table.take(list(first.values()))
        sets, names = [s.values.to_numpy().view(np.uint64) for s in chosen["shingles"]], list(first)
        sides = None if table["i"][0] == table["j"][0] else [int(b == table["j"][0]) for b in chosen["block"]]
        leads, links = similar_sets(sets, percent, chosen["copies"].to_pylist(), sides)
        found = [(names[k], names[leads[k]], n) for k, n in enumerate(links) if n]
        return pa.Table.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["name", "lead", "links"])

    return tasks.groupBy("component", "i", "j").applyInArrow(join, "name bigint, lead bigint, links bigint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 90, width: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Null texts and texts without words all stay, and null ids come last.
    Repeated rows become one.  All columns, whatever their names, come through.
    """
    groups = shingle_groups(docs, text, doc_id, percent, width).withColumn("alone", F.when(F.col("group").isNull(), F.col("row")))
    groups = materialize(groups.select("row", "doc_id", F.coalesce("group", "alone").alias("group"), F.col("group").isNull().alias("wordless")))
    same = ["group", "wordless"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    crowded = groups.groupBy(*same).agg(first.alias("first"), F.count("*").alias("size")).filter("size > 1")
    seen = groups.join(crowded, same).groupBy("row").agg(F.max(F.col("row") == F.col("first")).alias("stays"), F.count("*").alias("times"))
    seen = materialize(seen.filter("NOT stays OR times > 1"))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64(doc_id, text).alias("row"))
    marked = mapped(whole, seen, "left_semi").join(seen, "row", "left").filter(F.coalesce("stays", F.lit(True))).dropDuplicates(["row"])
    return mapped(whole, seen, "left_anti").select("doc.*").union(marked.select("doc.*"))
