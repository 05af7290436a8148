"""Token files: ids ranked by frequency, in a byte-aligned variable-length code.

A file set is a folder with two Parquet tables. ``ranks`` lists the token ids
by falling frequency; the most frequent 256 take one byte. ``blocks`` holds runs
of whole documents in ascending ``doc_id`` order: the lengths of their ids,
a control stream (two bits an id: its bytes less one) and a data stream
(the bytes themselves). Both streams are decoded by table lookup, without a
branch for each id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.scratch import new_path, stored
from transitstar.llm.tokens import encoder, in_slices, in_slices_of, tokenizer_definition

BLOCK_TOKENS = 1 << 19
#: Bytes of each of the four ids that a control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

RAW = "part int, inside bigint, doc_ids array<bigint>, lengths array<bigint>, tokens bigint, ids binary"
CODED = "start bigint, doc_ids array<bigint>, lengths array<bigint>, tokens bigint, control binary, data binary"
READ = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    values = values.astype("<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    four = np.zeros((-(-len(values) // 4), 4), np.uint8)
    four.reshape(-1)[: len(values)] = code
    return (four << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack`` was given."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    at = np.cumsum(width) - width
    stream = np.frombuffer(data + bytes(4), np.uint8)
    values = np.zeros(count, np.uint32)
    for k in range(4):
        values |= np.where(width > k, stream[at + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return values


def _tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Blocks of whole documents in ``doc_id`` order; ``inside`` counts the ids before one in its partition."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(definition), TaskContext.get().partitionId()
        width = own.words.width
        end = end_id.to_bytes(width, "little")
        doc_ids, found, size, inside = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            lengths = [len(x) // width for x in found]
            row = [[part], [inside], [doc_ids], [lengths], [size], [b"".join(found)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, kinds, strict=True)],
                ["part", "inside", "doc_ids", "lengths", "tokens", "ids"],
            )

        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
        for batch in in_slices_of(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), own.encode_all(batch["text"]), strict=True):
                doc_ids.append(doc_id)
                found.append(ids.as_py() + end)
                size += len(found[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield closed()
                    doc_ids, found, size, inside = [], [], 0, inside + size
        if found:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return ordered.mapInArrow(blocks, RAW)


def _by_frequency(blocks: DataFrame, dtype: str) -> np.ndarray:
    """All token ids that occur, most frequent first. Bounded by the vocabulary."""

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in in_slices(batches, 1):
            more = np.bincount(np.frombuffer(batch["ids"][0].as_buffer(), dtype), minlength=len(total))
            more[: len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = blocks.select("ids").mapInArrow(counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return np.array([r.id for r in sorted(rows, key=lambda r: (-r.n, r.id))], np.uint32)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write a file set to ``path``.

    Each document ends with ``end_id``. Null texts count as empty. Null ids come
    first; rows that share a ``doc_id`` are all kept, side by side. Other columns
    are ignored. An empty table gives an empty file set.
    """
    spark = docs.sparkSession
    blocks = stored(_tokenized(docs, definition, end_id), "token-blocks")
    dtype = encoder(definition).dtype
    ids = _by_frequency(blocks, dtype)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)

    before, total = {}, 0
    for row in blocks.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect():
        before[row.part], total = total, total + row.n

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            control, data = pack(rank_of[np.frombuffer(batch["ids"][0].as_buffer(), dtype)])
            start = before[batch["part"][0].as_py()] + batch["inside"][0].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([start], pa.int64()),
                    *(batch[c] for c in ("doc_ids", "lengths", "tokens")),
                    pa.array([control], pa.binary()),
                    pa.array([data], pa.binary()),
                ],
                ["start", "doc_ids", "lengths", "tokens", "control", "data"],
            )

    blocks.mapInArrow(coded, CODED).write.option("compression", "none").parquet(f"{path}/blocks")
    ranks = [(rank, int(i)) for rank, i in enumerate(ids)]
    spark.createDataFrame(ranks, "rank int, id bigint").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    ids = np.array([r.id for r in ranks], "<u4")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            row = batch.to_pylist()[0]
            found = ids[unpack(row["control"], row["data"], row["tokens"])].tobytes()
            ends = np.cumsum([0, *row["lengths"]])
            for k in range(0, len(row["doc_ids"]), 256):
                edges = ends[k : k + 257]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][k : k + 256], pa.int64()),
                        pa.array(row["start"] + edges[:-1]),
                        pa.array(np.diff(edges)),
                        pa.array([found[4 * a : 4 * b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.schema(CODED).parquet(f"{path}/blocks").mapInArrow(decoded, READ)


def token_file_digests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    path = new_path(spark, "token-files")
    definition = tokenizer_definition("word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{landing_dir}/documents.parquet"), path, definition, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
