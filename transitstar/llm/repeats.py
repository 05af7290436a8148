"""Removal of long byte strings that occur more than once anywhere in a corpus.

Prefix doubling names every position's next 1, 2, 4, ... bytes: the name of a
string twice as long comes from the names of its halves, up to the length that counts as a
repeat. Spark sorts names together with their positions, and positions whose name is unique
drop out. Two things keep the sorted tables small:

- First only sampled positions are sorted, by their next 64 bytes. The sample depends on the
  text alone and has one position in every string of the full length, so equal strings have equal samples.
- Around a sampled position, all strings that rely on it form a segment. Where whole
  segments are equal, their strings need no sorting of their own; the rest are sorted by the full length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored
from transitstar.llm.tokens import in_slices

LENGTH = 200
SAMPLED = 64
#: String starts handled at once; a place in a piece fits into 16 bits.
PIECE = 65_000
LOW_BITS = np.uint64(0xFFFF)


def _doubled(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of the strings that begin with one named string and end with the one ``offset`` bytes on."""
    joined = names[:-offset] * np.uint64(0x9E3779B97F4A7C15) + names[offset:]
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0xD6E8FEB86659FD93)
    joined ^= joined >> np.uint64(29)
    return joined


def position_names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next ``SAMPLED`` and of the next ``LENGTH`` bytes at each position that has them."""
    names, size = text.astype(np.uint64) + np.uint64(1), 1
    while size < SAMPLED:
        names, size = _doubled(names, size), 2 * size
    sampled = names
    while 2 * size <= LENGTH:
        names, size = _doubled(names, size), 2 * size
    return sampled, _doubled(names, LENGTH - size)


def _sampled_places(sampled: np.ndarray) -> np.ndarray:
    """For every full string, the place of the smallest name among its sampled-length strings, leftmost first."""
    least = sampled & ~LOW_BITS | np.arange(len(sampled), dtype=np.uint64)
    width, size = LENGTH - SAMPLED + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if width > size:
        least = np.minimum(least[: size - width], least[width - size :])
    return (least & LOW_BITS).astype(np.int64)


def segments(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of string starts that share a sampled place: its name, the segment's name, first start and count."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        sampled, full = position_names(data[at : at + PIECE + LENGTH - 1])
        place = _sampled_places(sampled)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.append(first[1:], len(place)) - 1
        ends = np.stack([full[first], full[last], ((place[first] - first) << 16 | last - first).astype(np.uint64)], axis=1)
        name = _doubled(_doubled(ends.ravel(), 1), 1)[::3]
        yield sampled[place[first]].view(np.int64), name.view(np.int64), first + at, last - first + 1


def _batch(columns: Iterable[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _segments(texts: DataFrame) -> DataFrame:
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [
                (key, name, np.full(len(key), doc), start << 16 | count)
                for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for key, name, start, count in segments((text or "").encode())
            ]
            if rows:
                yield _batch(map(np.concatenate, zip(*rows, strict=True)), ["key", "name", "doc", "place"])

    return texts.mapInArrow(found, "key bigint, name bigint, doc bigint, place bigint")


def _strings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full strings of the wanted segments, by name."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 64):
            rows = []
            for doc, text, wanted in zip(batch["doc"].to_pylist(), batch["text"], batch["wanted"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                place = np.asarray(wanted.values, np.int64)
                for at in range(0, len(data) - LENGTH + 1, PIECE):
                    own = (place >> 16 >= at) & (place >> 16 < at + PIECE)
                    if own.any():
                        _, full = position_names(data[at : at + PIECE + LENGTH - 1])
                        count = place[own] & 0xFFFF
                        start = np.repeat((place[own] >> 16) - np.cumsum(count) + count, count) + np.arange(count.sum())
                        rows.append((full[start - at].view(np.int64), np.full(len(start), doc), start))
            if rows:
                yield _batch(map(np.concatenate, zip(*rows, strict=True)), ["name", "doc", "start"])

    lists = wanted.groupBy("doc").agg(F.collect_set("place").alias("wanted"))
    # All columns go along, so that the last join of the texts finds them already dealt out by the same key.
    return texts.join(lists, "doc").select(*texts.columns, "wanted").mapInArrow(found, "name bigint, doc bigint, start bigint")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every row of ``docs``.

    Every byte goes that lies in a string of 200 bytes which also starts anywhere else, in the same text or
    another; overlapping strings count. Null texts count as empty. Rows that are equal are repeats of each
    other. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    alike, near = Window.partitionBy("key", "name"), Window.partitionBy("key")
    sorted_segments = _segments(texts.select("doc", "text")).select(
        "*", F.count("*").over(alike).alias("copies"), F.min(F.struct("doc", "place")).over(alike).alias("first")
    )
    sorted_segments = sorted_segments.select("*", (F.min("name").over(near) != F.max("name").over(near)).alias("mixed"))
    open_first = F.col("mixed") & (F.struct("doc", "place") == F.col("first"))
    repeated = sorted_segments.select("doc", "place", "copies", open_first.alias("open")).where("copies > 1 or open")
    repeated = stored(repeated, "repeated-segments")

    strings, same, spot = _strings(texts, repeated.where("open")), Window.partitionBy("name"), F.struct("doc", "start")
    again = strings.withColumn("again", F.min(spot).over(same) != F.max(spot).over(same)).where("again")
    whole = repeated.where("copies > 1").selectExpr("doc", "shiftright(place, 16) start", "place & 65535 count")
    covered = whole.unionByName(again.selectExpr("doc", "start", "1L count"))
    covered = covered.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("covered"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["covered"], strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, count = (np.asarray(spans.values.field(k), np.int64) for k in ("start", "count"))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count + LENGTH - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return texts.join(covered, "doc", "left").select("doc_id", "text", "covered").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What is left of every document, as a digest, without strings that repeat in the corpus."""
    found = remove_repeats(spark.read.parquet(f"{landing_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
