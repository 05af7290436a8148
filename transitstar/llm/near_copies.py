"""Near copies among documents: an exact join on the Jaccard similarity of word shingles.

Two sets can only be similar enough if they share a shingle among their rarest few
(prefix filter), and if their sizes and the shingles' places allow it (length and
positional filters). Surviving pairs are compared once, part by part of the hash range, so that
most misses end early (suffix filter).

Large groups of copies don't become pairs: documents with equal sets are one node, each
node is first compared with one hub at a time, a few times over, and only nodes that are
still in different groups are paired after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitstar.llm.components import components
from transitstar.llm.scratch import stored
from transitstar.llm.tokens import in_slices

WORDS = 5
#: Sets and shingles after which a pack is sent; a slice of texts more may be in it.
PACK_SETS, PACK_SHINGLES = 65_000, 750_000
#: Shingles that one task counts, about.
PART_SHINGLES = 750_000
#: Times that nodes are compared with one hub each before the rest is paired; results don't depend on it.
HUB_ROUNDS = 2
#: Nodes whose shares of own shingles differ by less than one part in this count as equally central.
CENTRAL = 50
#: The bits of an entry that name the set in its pack.
PLACE = np.uint64(0xFFFF)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: 64-bit words of a set's sketch. It rules pairs out best among texts of up to about 500 words.
SKETCH_WORDS = 8
#: Sets that one task compares with the same other set, about.
PARTNERS = 256


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; shorter texts are one shingle, empty ones none."""
    words = (text or "").encode().translate(LOWER).split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(h) - WORDS + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(WORDS):
        mixed = (mixed ^ h[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _node(found: np.ndarray) -> int | None:
    """One id for all documents with the same set."""
    return xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def _sketch(found: np.ndarray) -> dict[str, int]:
    """For each of the sketch's bits, whether an odd number of shingles falls on it.

    Every shingle that only one of two sets has changes one bit, so sketches differ in no more bits than sets in shingles.
    """
    odd = np.bincount((found >> np.uint64(20)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return {f"w{k}": word for k, word in enumerate(np.packbits(odd.astype(bool)).view(np.int64).tolist())}


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Sorted rows, gathered by ``key``. Binary values are views of the batch, not copies."""

    def row(values: tuple[pa.Scalar, ...], names: list[str]) -> dict:
        return {name: x.as_buffer() if isinstance(x, pa.BinaryScalar) else x.as_py() for name, x in zip(names, values, strict=True)}

    rows = (row(values, batch.schema.names) for batch in batches for values in zip(*batch.columns, strict=True))
    return (list(run) for _, run in groupby(rows, itemgetter(key)))


def _packed(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The shingles of many sets in one row for each part of the hash range.

    An entry holds 48 bits of a shingle's hash and 16 bits for the place of its set in ``sets``, which
    only the first row has: ids, then sizes. Equal sets in one pack count once.
    """
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    number = TaskContext.get().partitionId() << 32

    def pack(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate([found & ~PLACE | np.uint64(k) for k, found in enumerate(held.values())])
        entries.sort()
        ends = [0, *np.searchsorted(entries, edges), len(entries)]
        filled = np.flatnonzero(np.diff(ends))
        sets = np.array([list(held), [len(found) for found in held.values()]], np.int64).tobytes()
        data = [entries[ends[k] : ends[k + 1]].tobytes() for k in filled]
        columns = [np.full(len(filled), number), filled, data, [sets] + [None] * (len(filled) - 1)]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["pack", "part", "entries", "sets"])

    held: dict[int, np.ndarray] = {}
    for batch in in_slices(batches):
        held |= {_node(found): found for found in map(shingles, batch["text"].to_pylist()) if len(found)}
        if len(held) > PACK_SETS or sum(map(len, held.values())) > PACK_SHINGLES:
            yield pack(held)
            held, number = {}, number + 1
    if held:
        yield pack(held)


def _common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each row's entries those whose shingle others have too, with a level that rises with their number."""
    for rows in _runs(batches, "part"):
        entries = [np.frombuffer(row["entries"], np.uint64) for row in rows]
        grams, count = np.unique(np.concatenate(entries) >> np.uint64(16), return_counts=True)
        grams, level = np.append(grams[count > 1], PLACE << np.uint64(48)), np.minimum(8 * np.log2(count[count > 1]), 255).astype(np.uint8)
        kept = []
        for row, own in zip(rows, entries, strict=True):
            at = np.searchsorted(grams, own >> np.uint64(16))
            both = grams[at] == own >> np.uint64(16)
            if row["sets"] or both.any():
                kept.append((row["pack"], own[both].tobytes(), level[at[both]].tobytes(), row["sets"] and row["sets"].to_pybytes()))
        if kept:
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = [pa.array(x, k) for x, k in zip(zip(*kept, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["pack", "entries", "levels", "sets"])


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set that others have too; those that no other has come before them."""
    for rows in _runs(batches, "pack"):
        node, size = np.frombuffer(next(row["sets"] for row in rows if row["sets"]), np.int64).reshape(2, -1)
        entries = np.frombuffer(b"".join(row["entries"] for row in rows), np.uint64)
        levels = np.frombuffer(b"".join(row["levels"] for row in rows), np.uint8)
        owner = (entries & PLACE).astype(np.int64)
        order = np.lexsort((entries, levels, owner))
        entries, owner = entries[order], owner[order]
        common = np.bincount(owner, minlength=len(node))
        place = np.arange(len(owner)) + (size - np.cumsum(common))[owner]
        kept = place < (size - (3 * size + 3) // 4 + 1)[owner]
        grams, owner = (entries[kept] >> np.uint64(16)).astype(np.int64), owner[kept]
        data = [pa.array(x) for x in (grams, node[owner], size[owner], place[kept], (size - common)[owner])]
        yield pa.RecordBatch.from_arrays(data, ["gram", "node", "size", "place", "own"])


def _rare_shingles(docs: DataFrame, total: int) -> DataFrame:
    """The shingles of which two similar sets must share one, with their place in rare-first order.

    The first ``own`` places of a set are taken by shingles that no other set has.

    Shingles are counted exactly, part by part of the hash range, each in a task of its own: Spark hands a task's rows
    to Python in one batch, so several parts there would take memory together. Each part answers the packs that asked
    with the shingles that occur elsewhere; the others can't link anything and only take up places.
    """
    parts = 1 + total // PART_SHINGLES
    packs = docs.select("text").mapInArrow(lambda rows: _packed(rows, parts), "pack bigint, part bigint, entries binary, sets binary")
    counted = packs.repartitionById(parts, F.col("part").cast("int"))
    answers = counted.mapInArrow(_common, "pack bigint, entries binary, levels binary, sets binary")
    answers = answers.repartition(parts, "pack").sortWithinPartitions("pack")
    return answers.mapInArrow(_prefixes, "gram bigint, node bigint, size bigint, place bigint, own bigint").repartition("gram")


def _possible(a: str, b: str) -> Column:
    """Length and positional filters for two rows that share a shingle. Shingles that only one set has can't be common."""
    return F.expr(
        f"4 * least({a}.size, {b}.size) >= 3 * greatest({a}.size, {b}.size) and 7 * (least({a}.place - {a}.own, {b}.place - {b}.own)"
        f" + least({a}.size - {a}.place, {b}.size - {b}.place)) >= 3 * ({a}.size + {b}.size)"
    )


def _early(a: str, b: str) -> Column:
    """Whether a shared shingle is among those of which these two sets, given both sizes, must share one."""
    return F.expr(f"7 * {a}.place <= 4 * {a}.size - 3 * {b}.size and 7 * {b}.place <= 4 * {b}.size - 3 * {a}.size")


def _alike(a: str, b: str) -> Column:
    """Whether two sketches leave it open that the sets are similar: those differ in a seventh of their shingles at most."""
    differing = " + ".join(f"bit_count({a}.sketch.w{k} ^ {b}.sketch.w{k})" for k in range(SKETCH_WORDS))
    return F.expr(f"7 * ({differing}) <= {a}.size + {b}.size")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether 100 * intersection >= 75 * union, for sorted sets."""
    need = -(-3 * (len(a) + len(b)) // 7)
    edges = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    parts = [np.diff([0, *np.searchsorted(x, edges), len(x)]) for x in (a, b)]
    if np.minimum(*parts).sum() < need:
        return False
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= need


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar, judged by their whole sets.

    The sets of all partners of a ``b`` follow its own into one task, and into several where there are many.
    """
    spread = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    partners = pairs.join(spread, "b").selectExpr("a node", "b", "cast(pmod(hash(a), parts) as int) part", "1 later")
    own = spread.selectExpr("b node", "b", "explode(sequence(0, cast(parts - 1 as int))) part", "0 later")
    routes = partners.union(own).groupBy("node").agg(F.collect_list(F.struct("b", "part", "later")).alias("routes"))
    routes = nodes.groupBy("node").agg(F.min("doc").alias("doc")).join(routes, "node")
    texts = docs.select("doc", "text").join(routes, "doc").select("node", "text", "routes")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for node, text, routes in zip(batch["node"].to_pylist(), batch["text"].to_pylist(), batch["routes"].to_pylist(), strict=True):
                found = shingles(text)
                if _node(found) == node:
                    rows += [(r["b"], r["part"], r["later"], node, found.tobytes()) for r in routes]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["b", "part", "later", "node", "found"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in in_slices(batches):
            kept = []
            for b, later, node, found in zip(*(batch[c].to_pylist() for c in ("b", "later", "node", "found")), strict=True):
                found = np.frombuffer(found, np.uint64)
                if not later:
                    own = found
                elif similar(own, found):
                    kept.append((node, b))
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*kept, strict=True)], ["a", "b"])

    sent = texts.mapInArrow(sets, "b bigint, part int, later int, node bigint, found binary")
    sent = sent.repartition("b", "part").sortWithinPartitions("b", "part", "later")
    return stored(sent.mapInArrow(compared, "a bigint, b bigint"), "similar-pairs")


def _open(postings: DataFrame) -> DataFrame:
    """The rows of shingles that nodes of different groups (``root``) have in common."""
    gram = Window.partitionBy("gram")
    ends = postings.withColumn("low", F.min("root").over(gram)).withColumn("high", F.max("root").over(gram))
    return stored(ends.where("low != high").select("gram", "node", "size", "place", "own", "root").distinct(), "open-shingles")


def _hub_pairs(shared: DataFrame, turn: int) -> DataFrame:
    """Each node with the one hub of another group that it has most rare shingles in common with.

    Every shingle has one hub. It is a node with few shingles of its own: of many edited copies of one text, the
    least edited are similar to the most others. Among such nodes, the order differs with ``turn``.
    """
    order = (F.floor(CENTRAL * F.col("own") / F.col("size")), F.xxhash64("node", F.lit(turn)))
    first = F.min(F.struct(*order, "node", "size", "place", "own", "root")).over(Window.partitionBy("gram"))
    near = shared.withColumn("hub", first).alias("p").where("root != hub.root").where(_possible("p", "hub"))
    votes = near.groupBy("node", F.col("hub.node").alias("b")).count()
    return votes.groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``doc`` (a hash of id and text), ``n_shingles`` and ``root`` (the group, null without words) of every row."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shingles(t) for t in batch["text"].to_pylist()]
            data = [pa.array([len(x) for x in found], pa.int64()), pa.array([_node(x) for x in found], pa.int64()), pa.array(map(_sketch, found), words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["doc"], *data], ["doc_id", "doc", "n_shingles", "node", "sketch"])

    words = pa.struct([(f"w{k}", pa.int64()) for k in range(SKETCH_WORDS)])
    kinds = ", ".join(f"w{k}: bigint" for k in range(SKETCH_WORDS))
    nodes = stored(docs.mapInArrow(described, f"doc_id bigint, doc bigint, n_shingles bigint, node bigint, sketch struct<{kinds}>"), "nodes")
    identified = nodes.where("node is not null")
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0

    groups = None
    shared = _open(_rare_shingles(docs, total).withColumn("root", F.col("node")))
    for turn in range(HUB_ROUNDS):
        if shared.isEmpty():
            break
        links = _verified(stored(_hub_pairs(shared, turn), "hub-pairs"), docs, identified)
        groups = components(links if groups is None else links.union(groups.select("node", "root")))
        placed = shared.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        shared = _open(placed)

    sketches = identified.join(shared.select("node").distinct(), "node", "left_semi").select("node", "sketch").distinct()
    shared = shared.join(sketches, "node")
    p, q = shared.alias("p"), shared.alias("q")
    apart = F.expr("p.gram = q.gram and p.node < q.node and p.root != q.root")
    rest = p.join(q, apart & _possible("p", "q") & _early("p", "q") & _alike("p", "q"))
    rest = stored(rest.select(F.col("p.node").alias("a"), F.col("q.node").alias("b")).distinct(), "further-pairs")
    links = _verified(rest, docs, identified)
    groups = components(links if groups is None else links.union(groups.select("node", "root")))

    return nodes.join(groups, "node", "left").select("doc_id", "doc", "n_shingles", F.coalesce("root", "node").alias("root"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if 75 % of their joint five-word shingles are common to both;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without words have no links and
    form a group of their own. Rows that share a ``doc_id`` are judged by their own texts; rows without one
    have the group's id too, which is null if no row of the group has one. Other columns are ignored.
    """
    grouped = _grouped(docs)
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(smallest, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, but only one of each group of near copies.

    That is the one with the smallest id; one without an id stays only if no row of its group has one. Rows are judged by
    their own texts, also where they share an id. Of rows equal in id and text one stays. Texts without words all stay.
    """
    grouped = stored(_grouped(docs).where("root is not null").select("doc_id", "doc", "root"), "near-copy-rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc")).alias("first")
    kept = grouped.groupBy("root").agg(first).select("root", F.col("first.doc").alias("kept"))
    copies = grouped.join(kept, "root").where("doc != kept").select(F.col("doc").alias("_copy")).distinct()
    repeated = grouped.groupBy(F.col("doc").alias("_copy")).count().where("count > 1").select("_copy").join(copies, "_copy", "left_anti")
    row = F.xxhash64(docs["doc_id"], docs["text"])
    once = docs.join(copies.union(repeated), row == F.col("_copy"), "left_anti")
    return once.union(docs.join(repeated, row == F.col("_copy"), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_copies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(spark.read.parquet(f"{landing_dir}/documents.parquet"))
