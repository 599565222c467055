"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton accepts every run of words that occurs in some item.  A
document's words stream through it once; the state gives the longest run that
ends at the current word, so every copied window is found in linear time
whatever its length.  Items are read in blocks of bounded size, one automaton
each, and all documents pass every block: memory does not grow with the set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.texts import batch_texts, measure_texts

# ASCII letters (folded to lower case), digits and everything beyond ASCII belong to words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

SPANS = "array<struct<first:int,last:int>>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class SuffixAutomaton:
    """All word runs of the items added; ``scan`` finds their windows in a document."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[tuple[int, int], set[str]] = {}  # (state, window length) -> items with that window

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        q = self.next[last].get(word)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def build(self, items: list[tuple[str, list[bytes]]]) -> SuffixAutomaton:
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        for name, item in items:
            size, state = min(self.window, len(item)), 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    self.items.setdefault((state, size), set()).add(name)
        # Windows that end where a state's runs end: its own and those of its suffixes.
        ends: dict[int, list[int]] = {}
        for state, size in self.items:
            ends.setdefault(state, []).append(size)
        self.ends: list[tuple[tuple[int, int, set[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((size, state, self.items[state, size]) for size in sorted(ends.get(state, ()), reverse=True))
            self.ends[state] = own + self.ends[self.link[state]]
        return self

    def scan(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (first, last) word positions inside windows, and the items whose windows occur."""
        following, link, length, ends = self.next, self.link, self.length, self.ends
        found: list[tuple[int, int]] = []
        names: set[str] = set()
        state = run = 0
        for i, word in enumerate(document):
            while state and word not in following[state]:
                state = link[state]
                run = length[state]
            state = following[state].get(word, 0)
            if not state:
                run = 0
                continue
            run += 1
            if ends[state]:
                longest = 0
                for size, _, who in ends[state]:
                    if size <= run:
                        longest = longest or size
                        names |= who
                if longest:
                    found.append((i - longest + 1, i))
        return merge_spans(found), names


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in blocks of about ``block_words`` words, one partition in memory at a time."""
    block, size = [], 0
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t"))
    for row in rows.toLocalIterator():
        if item := words((row.t or "").encode()):
            block.append((row.i, item))
            size += len(item)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13, block_words: int = 200_000, cut: bool = False,
) -> DataFrame:
    """The ``keep`` columns with ``n_words``, the copied ``spans`` and the ``items`` they come from.

    A window is ``window`` consecutive words of an item, or a shorter item as
    a whole; spans are first and last word positions.  Null and empty texts
    have no words and items without words match nothing; repeated items count
    once per id.  With ``cut``, the column of that name has the texts without
    their spans, null where nothing is copied.
    """
    found = docs.withColumns({"spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")})
    block: list[tuple[str, list[bytes]]] = []
    for following in item_blocks(items, item_id, item_text, block_words):
        if block:
            found = _scan_block(found, block, docs.columns, text, window)
        block = following
    return _scan_block(found, block, keep, text, window, cut)


def _scan_block(
    found: DataFrame, block: list[tuple[str, list[bytes]]], keep: list[str], text: str, window: int, cut: bool = False
) -> DataFrame:
    """Adds what one block of items finds to the spans and items found so far, and cuts the texts if asked to."""

    def make():
        automaton = SuffixAutomaton(window).build(block)

        def measure(batch):
            sizes, spans, names, rest = [], [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
            for t, (old_spans, old_names) in zip(batch_texts(batch, text), before, strict=True):
                document = words(t)
                new_spans, new_names = automaton.scan(document)
                sizes.append(len(document))
                merged = merge_spans([(s["first"], s["last"]) for s in old_spans] + new_spans)
                spans.append([{"first": a, "last": b} for a, b in merged])
                names.append(sorted({*old_names, *new_names}))
                if cut:
                    rest.append(cut_spans(t, spans[-1]) if merged else None)
            return [sizes, spans, names, *([rest] if cut else [])]

        return measure

    new = f"n_words bigint, spans {SPANS}, items array<string>" + (", cut string" if cut else "")
    return measure_texts(found, [text, "spans", "items"], keep, new, make)


def n_hit() -> Column:
    """Words inside spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(percent: int = 5) -> Column:
    """Copied words make up at least ``percent`` of the document."""
    return (n_hit() > 0) & (100 * n_hit() >= percent * F.col("n_words"))


def decontaminate(
    docs: DataFrame, items: DataFrame, text: str = "text", percent: int = 5, window: int = 13, **names: str
) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    A document of which copied windows make up ``percent`` or more goes; from
    the others the copied spans are cut, each leaving a line break.  Texts
    without a copied window stay as they are, null texts included.
    """
    columns = docs.columns
    found = find_benchmark_text(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(text).alias("text")),
        items, ["row"], window=window, cut=True, **names,
    ).filter(~is_contaminated(percent))
    return found.select(
        *(F.coalesce("cut", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in columns)
    )


def cut_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, end = [], 0
    for span in spans:
        kept.append(text[end : at[span["first"]][0]])
        end = at[span["last"]][1]
    return b"\n".join([*kept, text[end:]])
