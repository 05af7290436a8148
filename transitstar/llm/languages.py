"""The languages of a document, as a mixture.

Each language has a smoothed distribution of byte trigrams, counted over all labelled documents. A
word's likelihood in a language is the product of its trigrams'. Expectation-maximisation finds the
shares of the languages that explain a document's words best. Languages are dropped one by one while the
penalised likelihood doesn't fall, so a few odd words don't add a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.llm.tokens import in_slices

#: Trigrams are counted in this many buckets of a hash.
BUCKETS = 1 << 16
#: Added to every count, so that an unseen trigram doesn't rule a language out.
SMOOTHING = 0.5
#: Bits of likelihood that a further language must gain for each doubling of the number of words.
PENALTY = 2.0
ROUNDS = 12
#: Bytes of text whose words are looked up at a time.
PIECE = 1 << 20
#: Languages that a task counts before it hands their counts on.
HELD_LANGUAGES = 64
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
#: Bytes that belong to a word: ASCII letters, in lower case, and all bytes of other characters.
_WORD_BYTES = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _trigrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where each word begins among them."""
    letters = np.frombuffer(b" " + data + b" ", np.uint8)
    inside = np.flatnonzero(letters != 32)
    wide = letters.astype(np.uint32)
    key = wide[inside - 1] * np.uint32(0x9E3779B1) ^ wide[inside] * np.uint32(0x85EBCA6B) ^ wide[inside + 1] * np.uint32(0xC2B2AE35)
    key = (key ^ key >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return key >> np.uint32(16), np.flatnonzero(letters[inside - 1] == 32)


def _pieces(text: str) -> Iterator[bytes]:
    """The word bytes of a text, in pieces that end between words where there is a gap to end at."""
    data, start = text.lower().encode(errors="replace").translate(_WORD_BYTES), 0
    while start < len(data):
        end = start + PIECE
        if end < len(data):
            gap = data.rfind(b" ", start, end)
            end = gap if gap > start else end
        yield data[start:end]
        start = end


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all rows of ``labelled`` (``lang``, ``text``); rows without either count nothing."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                found = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])
            held.clear()

        for batch in in_slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if lang not in held:
                    if len(held) == HELD_LANGUAGES:
                        yield from handed_on()
                    held[lang] = np.zeros(BUCKETS, np.int64)
                for piece in _pieces(text):
                    held[lang] += np.bincount(_trigrams(piece)[0], minlength=BUCKETS)
        yield from handed_on()

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(counted, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """The languages in order of name, and the log-likelihood of each trigram bucket in each."""

    names: list[str]
    likelihood: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Count all of ``labelled``. The counts are one number for each language and bucket, whatever the rows."""
        found = count_trigrams(labelled).toArrow()
        names = sorted(set(found["lang"].to_pylist()))
        counts = np.full((BUCKETS, len(names)), SMOOTHING)
        place = {name: k for k, name in enumerate(names)}
        counts[found["bucket"].to_numpy(), [place[x] for x in found["lang"].to_pylist()]] += found["n"].to_numpy()
        return cls(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def words(self, text: str) -> np.ndarray:
        """The log-likelihood of each word in each language, the best language's being 0."""
        found = []
        for piece in _pieces(text):
            buckets, begins = _trigrams(piece)
            if len(begins):
                found.append(np.add.reduceat(self.likelihood[buckets], begins, axis=0))
        words = np.concatenate(found) if found else np.zeros((0, len(self.names)), np.float32)
        return words - words.max(axis=1, keepdims=True, initial=-np.inf)

    def shares(self, texts: list[str]) -> np.ndarray:
        """The share of each language in each text; 0 for those that are not in its set."""
        found = [self.words(text) for text in texts]
        lengths = np.array([len(words) for words in found])
        shares = np.zeros((len(texts), len(self.names)))
        filled = np.flatnonzero(lengths if self.names else [])
        if len(filled):
            shares[filled] = _mixtures(np.exp(np.concatenate(found)), lengths[filled])
        return shares


def _maximised(words: np.ndarray, lengths: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some rounds of expectation-maximisation, and the log-likelihood of each text."""
    begins = np.append(0, np.cumsum(lengths)[:-1])
    for _ in range(ROUNDS):
        joint = words * np.repeat(shares, lengths, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
        shares = (np.add.reduceat(joint, begins, axis=0) / lengths[:, None]).astype(np.float32)
    explained = np.einsum("ij,ij->i", words, np.repeat(shares, lengths, axis=0))
    return shares, np.add.reduceat(np.log(np.maximum(explained, 1e-30)), begins)


def _mixtures(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best set of languages for each text, with their shares.

    ``words`` holds the likelihoods of all texts' words, one text after the other.
    """
    count = words.shape[1]
    shares, fit = _maximised(words, lengths, np.full((len(lengths), count), 1 / count, np.float32))
    cost = PENALTY * np.log(1 + lengths)
    open_texts, ends = np.arange(len(lengths)), np.cumsum(lengths)
    while len(open_texts):
        fewer, sizes = shares[open_texts], lengths[open_texts]
        # All languages with less than half a word go at once, or else the smallest one.
        small = (fewer > 0) & (fewer * sizes[:, None] < 0.5)
        least = np.where(fewer > 0, fewer, 2).argmin(axis=1)
        small[np.arange(len(fewer)), least] = True
        small[np.arange(len(fewer)), fewer.argmax(axis=1)] = False
        more = small.any(axis=1)
        open_texts, fewer, sizes, small = open_texts[more], fewer[more], sizes[more], small[more]
        if not len(open_texts):
            break
        fewer = np.where(small, 0, fewer)
        fewer /= fewer.sum(axis=1, keepdims=True)
        own = np.arange(sizes.sum()) + np.repeat(ends[open_texts] - np.cumsum(sizes), sizes)
        fewer, refit = _maximised(words[own], sizes, fewer)
        better = refit + cost[open_texts] * small.sum(axis=1) >= fit[open_texts]
        open_texts = open_texts[better]
        shares[open_texts], fit[open_texts] = fewer[better], refit[better]
    return shares


def document_mixtures(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` of every row of ``docs`` (``doc_id``, ``text``).

    ``languages`` lists the document's languages with their shares of its words, the largest first, ``lang_pred`` is the
    first of them and ``score`` its share. Texts that are null or have no letter have none: ``und`` and 0. So
    has every text if no language was learned. Equal shares are ordered by name. Repeated rows stay; other columns are
    ignored.
    """

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [text if text and _LETTER.search(text) else "" for text in batch["text"].to_pylist()]
            shares = model.shares(texts)
            listed = []
            for row in shares:
                order = sorted(np.flatnonzero(row > 0), key=lambda k: -row[k])
                listed.append([{"lang": model.names[k], "share": min(float(row[k]), 1.0)} for k in order])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(listed, kind)], ["doc_id", "languages"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judged, "doc_id bigint, languages array<struct<lang: string, share: double>>"
    )
    best = F.try_element_at("languages", F.lit(1))
    return found.select(
        "doc_id",
        F.coalesce(best["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(best["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def document_languages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The languages of every document. A third of the labelled ones, marked ``held_out``, take no part in the learning."""
    docs = spark.read.parquet(f"{landing_dir}/documents.parquet")
    third = "crc32(cast(doc_id as string)) % 3"
    found = document_mixtures(docs, LanguageModel.fit(docs.where(f"{third} != 1")))
    return found.select("doc_id", F.expr(f"coalesce({third} = 1, false)").alias("held_out"), "lang_pred", "score", "languages")
