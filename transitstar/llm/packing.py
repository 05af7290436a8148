"""Packing documents into training sequences with lexically related neighbours.

The corpus is dealt into shards of bounded size by content, so that documents that share
rare terms meet at every corpus size. Each shard holds an inverted index of its documents,
scored by BM25 with document frequencies of the whole corpus. A seed document opens a window; its best unused neighbours fill
the rest. The one that no longer fits is cut, and its rest seeds the next window,
so only the last window of a shard is padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored
from transitstar.llm.tokens import encoder, in_slices_of, tokenizer_definition

SHARD_TOKENS = 1 << 21
#: Terms of a seed that query the index: those with the largest weights.
QUERY_TERMS = 24
K1, B = 1.2, 0.75
#: Components of the sketches that documents are dealt by, and sampled documents for each shard.
SKETCH, SAMPLED = 256, 64
#: Bytes of ids that are counted together.
IDS_BYTES = 1 << 20

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, ids binary"
)


def term_weights(counts: np.ndarray, idf: np.ndarray, relative_length: np.ndarray | float) -> np.ndarray:
    """BM25 weights of terms that occur ``counts`` times in documents of that length, in mean lengths."""
    return idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative_length))


def term_counts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each text: the text's number, the id, and how often it occurs there. One sort for all."""
    width = 8 * texts[0].itemsize
    # Keys of 32 bits are sorted in half the time.
    kind = np.uint32 if width == 16 and len(texts) <= 1 << 16 else np.uint64
    keys = np.repeat(np.arange(len(texts), dtype=kind) << kind(width), [len(x) for x in texts]) | np.concatenate(texts)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    found = keys[first]
    return (found >> kind(width)).astype(np.int64), (found & kind((1 << width) - 1)).astype(np.int64), np.diff(first, append=len(keys))


class Sketches:
    """Short vectors of documents' heaviest terms, near each other if documents share some of these."""

    def __init__(self, idf: np.ndarray, mean_length: float):
        self.idf, self.mean_length = idf, mean_length
        self.planes = np.random.default_rng(5).standard_normal((len(idf), SKETCH), np.float32)

    def of(self, texts: list[np.ndarray], ties: np.ndarray) -> np.ndarray:
        """One row for each text; ``ties``, from -1 to 1, tell equal texts apart."""
        rows = np.empty((len(texts), SKETCH + 1), np.float32)
        docs, terms, counts = term_counts(texts)
        lengths = np.array([len(x) for x in texts])
        weights = term_weights(counts, self.idf[terms], lengths[docs] / self.mean_length)
        first = np.searchsorted(docs, np.arange(len(texts) + 1))
        for row, start, end in zip(rows, first[:-1], first[1:], strict=True):
            heavy = start + np.argsort(-weights[start:end], kind="stable")[:QUERY_TERMS]
            row[:-1] = weights[heavy].astype(np.float32) @ self.planes[terms[heavy]]
        rows[:, :-1] /= np.maximum(np.linalg.norm(rows[:, :-1], axis=1, keepdims=True), 1e-9)
        rows[:, -1] = 1e-3 * ties
        return rows


def _apart(points: np.ndarray) -> tuple[np.ndarray, float]:
    """A direction that separates two clusters of ``points``, and the middle between them."""
    centre = points.mean(axis=0)
    centred = points - centre
    direction = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(8):
        direction = centred.T @ (centred @ direction)
        direction = direction / max(np.linalg.norm(direction), 1e-30)
    middle = centre @ direction
    for _ in range(8):
        side = points @ direction > middle
        if side.all() or not side.any():
            break
        high, low = points[side].mean(axis=0), points[~side].mean(axis=0)
        direction = (high - low) / max(np.linalg.norm(high - low), 1e-30)
        middle = (high + low) @ direction / 2
    return direction, float(middle)


class ShardTree:
    """Shards of about equal size, by repeated splits between clusters of sampled sketches.

    A cluster larger than a shard is split further, one of equal texts by their ties.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, shards: int):
        self.directions = np.zeros((shards, points.shape[1]), np.float32)
        self.bounds = np.zeros(shards)
        self.below = np.zeros((shards, 2), np.int64)
        self.used = 0
        self.root = self._grow(points, sizes, 0, shards)

    def _grow(self, points: np.ndarray, sizes: np.ndarray, first: int, count: int) -> int:
        """The node over shards ``first`` to ``first + count``; a single shard is its complement."""
        if count == 1 or len(points) < 2:
            return ~first
        direction, middle = _apart(points)
        along = points @ direction
        order = np.argsort(along, kind="stable")
        covered = np.cumsum(sizes[order]) / sizes.sum()
        least = max(1, count // 8)
        low = min(max(round(count * sizes[along <= middle].sum() / sizes.sum()), least), count - least)
        bound = along[order[min(np.searchsorted(covered, low / count), len(order) - 2)]]
        node, self.used = self.used, self.used + 1
        self.directions[node], self.bounds[node] = direction, bound
        left = along <= bound
        self.below[node] = (
            self._grow(points[left], sizes[left], first, low),
            self._grow(points[~left], sizes[~left], first + low, count - low),
        )
        return node

    def shard_of(self, points: np.ndarray) -> np.ndarray:
        at = np.full(len(points), self.root)
        while (open_rows := np.flatnonzero(at >= 0)).size:
            nodes = at[open_rows]
            along = (points[open_rows] * self.directions[nodes]).sum(axis=1)
            at[open_rows] = self.below[nodes, (along > self.bounds[nodes]).astype(int)]
        return ~at


class ShardIndex:
    """BM25 postings of a shard's documents, by token id."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(x) for x in texts])
        docs, terms, counts = term_counts(texts)
        weights = term_weights(counts, idf[terms], lengths[docs] / mean_length)
        self.terms, self.weights, self.first = terms, weights, np.searchsorted(docs, np.arange(len(texts) + 1))
        # Numbers of 16 bits are sorted by digits, in a tenth of the time.
        order = np.argsort(terms.astype(np.min_scalar_type(len(idf))), kind="stable")
        self.docs, self.by_term = docs[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.size = len(texts)

    def scores(self, doc: int) -> np.ndarray:
        """How well every document of the shard answers the heaviest terms of ``doc``."""
        own = slice(self.first[doc], self.first[doc + 1])
        terms = self.terms[own][np.argsort(-self.weights[own], kind="stable")[:QUERY_TERMS]]
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        docs = np.concatenate([self.docs[s] for s in spans])
        return np.bincount(docs, np.concatenate([self.by_term[s] for s in spans]), self.size)


def fill_windows(texts: list[np.ndarray], index: ShardIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset); every id lies in exactly one."""
    unused = np.ones(len(texts), bool)
    upcoming = iter(np.argsort([-len(x) for x in texts], kind="stable"))
    sequence = offset = 0

    def placed(doc: int) -> Iterator[tuple[int, int, int, int, int]]:
        nonlocal sequence, offset
        at = 0
        while at < len(texts[doc]):
            length = min(window - offset, len(texts[doc]) - at)
            yield doc, at, length, sequence, offset
            at, offset = at + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0

    for first in upcoming:
        seed = int(first) if unused[first] else None
        while seed is not None:
            if unused[seed]:
                unused[seed] = False
                yield from placed(seed)
            if not offset:
                break
            scores = np.where(unused, index.scores(seed), 0)
            best = np.argsort(-scores, kind="stable")[:window]
            seed = None
            for doc in best[scores[best] > 0]:
                opened = sequence
                unused[doc] = False
                yield from placed(int(doc))
                if sequence > opened:
                    seed = int(doc)
                    break


def pack_documents(docs: DataFrame, definition: str, end_id: int, window: int = 2048) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``), with their ids and their places in sequences.

    A document's ids end with ``end_id``. Null texts count as empty and still
    give that one id. Rows that share a ``doc_id`` are packed apart. Other columns are
    ignored; an empty table gives no pieces.
    """
    dtype = encoder(definition).dtype
    width = int(dtype[-1])
    end = end_id.to_bytes(width, "little")

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in in_slices_of(batches, "text"):
            ids = pc.binary_join_element_wise(own.encode_all(batch["text"]), end, b"")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in in_slices_of(batches, "ids", IDS_BYTES):
            _, terms, _ = term_counts([np.frombuffer(x.as_buffer(), dtype) for x in batch["ids"]])
            more = np.bincount(terms, minlength=len(total))
            more[: len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    texts = stored(source.mapInArrow(tokenized, "doc_id bigint, ids binary"), "packing-ids")
    size = texts.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.length("ids")), F.lit(0)).alias("bytes")).first()
    counts = texts.select("ids").mapInArrow(frequencies, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(max((r.id for r in counts), default=0) + 1)
    for r in counts:
        found[r.id] = r.n
    idf = np.log1p((size.docs - found + 0.5) / (found + 0.5))
    mean_length = size.bytes / width / max(1, size.docs)
    shards = max(1, math.ceil(size.bytes / width / SHARD_TOKENS))

    def packed(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        doc_ids = shard["doc_id"].to_pylist()
        ids = [np.frombuffer(x.as_buffer(), dtype) for x in shard["ids"]]
        found = list(fill_windows(ids, ShardIndex(ids, idf, mean_length), window))
        doc, start, length, sequence, offset = np.array(found, np.int64).T
        return pa.table(
            {
                "doc_id": pa.array([doc_ids[d] for d in doc], pa.int64()),
                "start": start,
                "length": length,
                "doc_tokens": np.array([len(x) for x in ids])[doc],
                "sequence_id": sequence + (key[0].as_py() << 32),
                "offset": offset,
                "ids": pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length, strict=True)], pa.binary()),
            }
        )

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
        sketches = Sketches(idf, mean_length)
        for batch in in_slices_of(batches, "ids", IDS_BYTES):
            ids = [np.frombuffer(x.as_buffer(), dtype) for x in batch["ids"]]
            yield batch, ids, sketches.of(ids, batch["tie"].to_numpy())

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, points in sketched(batches):
            columns = [pa.array([p.tobytes() for p in points], pa.binary()), pa.array([len(x) for x in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["point", "size"])

    if shards == 1:
        return texts.withColumn("shard", F.lit(0).cast("long")).groupBy("shard").applyInArrow(packed, PIECES)

    tied = texts.withColumn("tie", F.xxhash64("doc_id", "ids") / F.lit(2.0**63))
    share = SAMPLED * shards / size.docs
    sample = tied.where(F.abs(F.xxhash64("ids", "doc_id") / F.lit(2.0**63)) < share).mapInArrow(sampled, "point binary, size bigint")
    chosen = sorted((bytes(r.point), r.size) for r in sample.collect())
    points = np.frombuffer(b"".join(p for p, _ in chosen), np.float32).reshape(-1, SKETCH + 1)
    tree = ShardTree(points, np.array([n for _, n in chosen], float), shards)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, points in sketched(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(tree.shard_of(points))], ["doc_id", "ids", "shard"])

    dealt = tied.mapInArrow(placed, "doc_id bigint, ids binary, shard bigint")
    return dealt.groupBy("shard").applyInArrow(packed, PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of at most 2,048 ids, each with a checksum in place of its ids."""
    pieces = pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 token ids."""
    return packed_pieces(spark.read.parquet(f"{landing_dir}/documents.parquet"))
