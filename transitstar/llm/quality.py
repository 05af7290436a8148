"""Text quality by a vote of the nearest labelled documents.

Texts become vectors of hashed character trigrams and of one further term, a word
that repeats the one before it. A truncated singular value decomposition of a
bounded sample of labelled documents gives the latent space. Every document is compared
with all labelled vectors there; the closest vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.tokens import in_slices

#: Trigram buckets; the last column of a term matrix counts repeated words.
BUCKETS = 2048
REPEAT_WEIGHT = 3.0
#: Counts of labelled texts are sent in two bytes; a term that occurs more often counts this many times.
MOST = 65_535
#: Labelled documents that are kept for the vote, at most.
MAX_LABELLED = 4000
DIMENSIONS, NEIGHBOURS, SHARPNESS = 64, 10, 8
THRESHOLD = 0.3


def term_counts(texts: Iterable[str | None]) -> np.ndarray:
    """One row of term counts for each text; null and empty texts have no terms."""
    rows = []
    for text in texts:
        row = np.zeros(BUCKETS + 1, np.float32)
        if text:
            b = np.frombuffer(b"  " + text.encode() + b"  ", np.uint8).astype(np.uint32)
            key = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)
            key = (key ^ key >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            row[:BUCKETS] = np.bincount(key >> np.uint32(21), minlength=BUCKETS)
            words = text.split()
            row[BUCKETS] = sum(map(eq, words, words[1:]))
        rows.append(row)
    return np.array(rows, np.float32).reshape(-1, BUCKETS + 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Labelled vectors in the latent space and the way into it."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """``counts`` is worked on in place, in single precision, since it is the driver's largest table."""
        weights = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1).astype(np.float32)
        weights[BUCKETS] *= REPEAT_WEIGHT
        np.sqrt(counts, out=counts)
        counts *= weights
        counts /= np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-9)[:, None]
        _, basis = np.linalg.eigh(counts.T @ counts)
        basis = basis[:, ::-1][:, :DIMENSIONS].copy()
        return cls(weights, basis, _unit(counts @ basis), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the neighbours; without any similar one, its share among all."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        near = _unit(_unit(np.sqrt(counts) * self.weights) @ self.basis) @ self.vectors.T
        count = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, count - 1, axis=1)[:, :count]
        votes = np.clip(np.take_along_axis(near, top, 1), 0, 1).astype(np.float64) ** SHARPNESS
        return ((votes * self.labels[top]).sum(axis=1) + 1e-6 * prior) / (votes.sum(axis=1) + 1e-6)


def train(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourVote:
    """Fit on up to ``max_labelled`` rows of ``labelled`` (``doc_id``, ``quality``), picked by a hash of the id.

    Null labels take no part. Repeated ids count once, with the mean of their labels.
    """
    chosen = labelled.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labels = {r.doc_id: r.label for r in chosen.collect()}

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = np.minimum(term_counts(batch["text"].to_pylist()), MOST).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "terms"])

    ids = docs.sparkSession.createDataFrame([(i,) for i in labels], "doc_id bigint")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids), "doc_id", "left_semi")
    found = texts.mapInArrow(counted, "doc_id bigint, terms binary").toArrow()
    place = {doc_id: k for k, doc_id in enumerate(found["doc_id"].to_pylist())}
    counts = np.empty((len(place), BUCKETS + 1), np.float32)
    for row, doc_id in enumerate(sorted(place)):
        counts[row] = np.frombuffer(found["terms"][place[doc_id]].as_py(), np.uint16)
    return NeighbourVote.fit(counts, np.array([labels[i] for i in sorted(place)]))


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``doc_id``, ``text`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Null and empty texts get the share of good documents among the labelled ones.
    Repeated rows stay; other columns are ignored.
    """

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            score = model.score(term_counts(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, "score"])

    schema = "doc_id bigint, text string, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)


def for_training(labels: DataFrame) -> DataFrame:
    """The labelled rows outside the held-out fifth."""
    return labels.where("crc32(cast(doc_id as string)) % 5 != 0")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is good enough to train on."""
    model = train(docs, for_training(labels))
    schema = docs.schema

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            good = model.score(term_counts(batch["text"].to_pylist())) >= THRESHOLD
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(kept, schema)


def document_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score every document; rows held out from training are marked."""
    docs = spark.read.parquet(f"{landing_dir}/documents.parquet")
    model = train(docs, for_training(spark.read.parquet(f"{landing_dir}/labels.parquet")))
    return score_quality(docs, model).select(
        "doc_id",
        F.expr("coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
