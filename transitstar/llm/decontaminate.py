"""Benchmark items that occur in documents, allowing for a share of edits.

By the q-gram lemma, an item of m characters found with up to e edits shares at least
m - q + 1 - q * e of its q-grams with the place where it occurs, on diagonals that lie
within e of each other. Counting shared q-grams in overlapping bands of diagonals
leaves few places, which a banded alignment verifies. Items too short for a q-gram are looked up exactly,
as whole words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.tokens import in_slices

Q = 8
MAX_EDITS = 0.06
#: Characters of a stretch whose shared q-grams are counted first, whatever their item.
STRETCH = 64
#: Characters of benchmark items held by a task at once; more take several passes.
MAX_ITEM_CHARS = 4_000_000
BITS = 22

LEAKS = "doc_id bigint, item_id bigint, edits int, start bigint, `end` bigint"


def _joined(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def folded(text: str | None) -> np.ndarray:
    """Code points of a text in lower case with single spaces."""
    return np.frombuffer(_joined(text).encode("utf-32-le"), np.uint32)


def _grams(chars: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on."""
    h = chars
    for k, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        h = h[:-k] * np.uint32(factor) + h[k:]
    return (h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D)


def aligned(item: np.ndarray, text: np.ndarray, first: int, last: int, edits: int) -> tuple[int, int, int] | None:
    """Edits, start and end of ``item`` in ``text``, beginning between ``first`` and ``last``; None beyond ``edits``.

    Only cells within ``edits`` of those diagonals are filled in.
    """
    low = first - edits
    width = last - low + edits + 1
    at = np.arange(width)
    padded = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low : max(a, b) - low] = text[a : max(a, b)]
    cost, begin = np.zeros(width, np.int64), at.copy()
    for i, char in enumerate(item):
        match = cost + (padded[i : i + width] != char)
        skip = np.append(cost[1:] + 1, 1 << 30)
        begin = np.where(skip < match, np.append(begin[1:], 0), begin)
        cost = np.minimum(match, skip)
        # Characters of the text between two of the item: the cheapest cell to the left, plus the steps from it.
        keyed = (cost - at) * width + at
        best = np.minimum.accumulate(keyed)
        source = best % width
        begin, cost = begin[source], cost[source] + at - source
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(cost[end]), low + int(begin[end]), low + end + len(item)


class ShortItems:
    """Items of fewer than ``Q`` characters, found as whole words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, list[int]] = {}
        for item_id, text in items:
            if 0 < len(joined := _joined(text)) < Q:
                self.ids.setdefault(joined, []).append(item_id)
        self.automaton = Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item, 0 edits, start and end of the first place of each item."""
        if not self.ids or not text:
            return []
        joined, first = _joined(text), {}
        for last, item in self.automaton.iter(joined):
            start = last + 1 - len(item)
            within = joined[start - 1 : start].isalnum() and item[0].isalnum() or item[-1].isalnum() and joined[last + 1 : last + 2].isalnum()
            if item not in first and not within:
                first[item] = start
        return [(item_id, 0, start, start + len(item)) for item, start in first.items() for item_id in self.ids[item]]


class Benchmark:
    """The q-grams of all items, for counting in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.items = [], []
        for item_id, text in items:
            chars = folded(text)
            if len(chars) >= Q:
                self.ids.append(item_id)
                self.items.append(chars)
        lengths = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.minimum((lengths * MAX_EDITS).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        stretches = -(-(lengths + self.edits) // STRETCH)
        self.least_near = int((-(-self.least // stretches)).min()) if len(lengths) else 0
        grams = [_grams(x) for x in self.items]
        counts = [len(g) for g in grams]
        keys = np.concatenate([*grams, np.empty(0, np.uint32)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item_of = np.repeat(np.arange(len(grams)), counts)[order]
        self.place = np.concatenate([np.arange(n) for n in [*counts, 0]])[order]
        self.known = np.zeros(1 << BITS, bool)
        self.known[self.keys >> np.uint32(32 - BITS)] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item, edits, start and end of each item found; places count in the folded text."""
        chars = folded(text)
        if len(chars) < Q or not self.items:
            return []
        grams = _grams(chars)
        met = self.known[grams >> np.uint32(32 - BITS)]
        total = np.concatenate([[0], np.cumsum(met, dtype=np.int32)])
        ends = np.minimum(np.arange(len(grams)) + STRETCH, len(grams))
        near = total[ends] - total[:-1] >= self.least_near
        if not near.any():
            return []
        # Every gram of an item's place counts, so stretches widen by the longest item.
        reach = max(map(len, self.items)) * 2
        edges = np.zeros(len(grams) + 1, np.int32)
        dense = np.flatnonzero(near)
        np.add.at(edges, np.maximum(dense - reach, 0), 1)
        np.add.at(edges, np.minimum(dense + reach, len(grams)), -1)
        spots = np.flatnonzero(met & (np.cumsum(edges[:-1]) > 0))
        low, high = np.searchsorted(self.keys, grams[spots]), np.searchsorted(self.keys, grams[spots], "right")
        many = high - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, diagonal = self.item_of[rows], np.repeat(spots, many) - self.place[rows]
        best: dict[int, tuple[int, int, int]] = {}
        step = self.edits[item] + 1
        for shift in (0, 1):
            # Bands are two steps wide and overlap by one, so a range of one step lies within a band.
            band = (diagonal // step + shift) // 2
            keys, counts = np.unique(item << 40 | band + (1 << 39), return_counts=True)
            items = keys >> 40
            for k in np.flatnonzero(counts >= self.least[items]):
                which, e = int(items[k]), int(self.edits[items[k]])
                first = (2 * (int(keys[k] & (1 << 40) - 1) - (1 << 39)) - shift) * (e + 1)
                found = aligned(self.items[which], chars, first, first + 2 * e + 1, e)
                if found and (which not in best or found < best[which]):
                    best[which] = found
        return [(self.ids[which], *best[which]) for which in sorted(best)]


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in groups of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = max(1, math.ceil(size / MAX_ITEM_CHARS))
    for group in range(groups):
        yield [tuple(r) for r in items.where(F.expr(f"pmod(xxhash64(item_id, text), {groups}) = {group}")).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``start`` and ``end`` of each benchmark item found in a document.

    Case and runs of white space don't count; places refer to the text without them. An item counts
    once for each row of ``docs``, at its best place. Null and empty texts hold nothing, and null and empty items are never
    found. Items of fewer than eight characters are found where they stand as whole words, without edits. Other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items in _passes(benchmark):

        def searched(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]] = items) -> Iterator[pa.RecordBatch]:
            known, short = Benchmark(items), ShortItems(items)
            for batch in in_slices(batches):
                texts = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                rows = [(d, *x) for d, t in texts for x in known.leaks(t) + short.leaks(t)]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "start", "end"])

        one = source.mapInArrow(searched, LEAKS)
        found = one if found is None else found.unionAll(one)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, in whose text no benchmark item is found.

    Items of fewer than eight characters don't count here: a text that says ``yes`` has not leaked an answer.
    """
    for items in _passes(benchmark):

        def clean(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]] = items) -> Iterator[pa.RecordBatch]:
            known = Benchmark(items)
            for batch in in_slices(batches):
                yield batch.filter(pa.array([not known.leaks(t) for t in batch["text"].to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_leaks(spark.read.parquet(f"{landing_dir}/documents.parquet"), spark.read.parquet(f"{landing_dir}/benchmark.parquet"))
