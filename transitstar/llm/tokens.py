"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words kept with their ids by each worker. Beyond that a new table begins, which takes over what it meets again of the last one.
MAX_WORDS = 300_000
#: Bytes of text whose words are looked up together, each distinct one once.
SLICE_BYTES = 1 << 23
#: Longer words are encoded each time, so that the table's size stays bounded.
MAX_WORD_CHARS = 48


#: Marks that often follow a word; the tokenizer separates them from it.
MARKS = ",.;:!?*$#%&|"
#: These letters stand for themselves in normalised text, but for their case.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))


class _Words(dict):
    """Word -> the bytes of its ids, filled as words turn up."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.tokenizer, self.width = tokenizer, width
        self.letters: dict[int, str] = {}
        self.code = "H" if width == 2 else "I"
        self.earlier: dict[str, bytes] = {}

    def use_letters(self) -> None:
        """Learn how the tokenizer spells single letters for its model."""
        split, normal = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        self.letters = {ord(c): "".join(piece for piece, _ in split(normal(c))) for c in LETTERS}
        self.plain = all(self.letters[ord(c)] == c for c in ascii_lowercase)
        self.tokenize = self.tokenizer.model.tokenize

    def joined(self, ids: Iterable[int]) -> bytes:
        found = array(self.code, ids)
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def renew(self) -> None:
        """Begin a new table and keep the last one to look words up in."""
        self.earlier = dict(self)
        self.clear()

    def ids(self, text: str) -> bytes:
        return self.joined(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            if self.letters and word.isalpha() and (word.isascii() or max(word) <= LETTERS[-1]):
                spelled = word if self.plain and word.isascii() and word.islower() else word.translate(self.letters)
                ids = self.joined([t.id for t in self.tokenize(spelled)])
            else:
                ids = self.ids(word)
        if len(word) <= MAX_WORD_CHARS:
            self[word] = ids
        return ids

    def of_each(self, words: pa.Array) -> pa.Array:
        """The ids of every word, each distinct one looked up once."""
        distinct = words.dictionary_encode()
        found = [self[word] for word in distinct.dictionary.to_numpy(zero_copy_only=False)]
        return pa.array(found, pa.binary()).take(distinct.indices)

    def of_parts(self, words: pa.Array) -> pa.Array:
        """The same, where letters and the marks after them are looked up apart, and letters in one case if the tokenizer folds it."""
        marks = pc.utf8_ltrim(words, LETTERS)
        parted = pc.equal(pc.utf8_ltrim(marks, MARKS), "")
        letters = pc.utf8_rtrim(words, MARKS)
        if all(self.letters[ord(c)] == self.letters[ord(c.lower())] for c in ascii_uppercase):
            letters = pc.ascii_lower(letters)
        first, rest = pc.if_else(parted, letters, words), pc.if_else(parted, marks, "")
        return pc.binary_join_element_wise(self.of_each(first), self.of_each(rest), b"")


class TextEncoder:
    """Encodes whole texts, without special tokens.

    Where a tokenizer drops white space, words are independent of each other and
    each distinct word is encoded once. Other tokenizers get the text as one piece.
    """

    PROBE = "One two,\nthree.  FOUR it's Été*** der. ÜBER!! naïve, Straße 42"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        #: Ids are little-endian and unsigned, in two bytes if the vocabulary allows it.
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.words = _Words(self.tokenizer, int(self.dtype[-1]))
        whole = self.words.ids(self.PROBE)
        probe = pa.array([self.PROBE])
        self.by_word = self._joined(probe)[0].as_py() == whole
        self.words.clear()
        if self.by_word and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            self.words.use_letters()
            if self._joined(probe)[0].as_py() != whole:
                self.words.letters = {}
            self.words.clear()

    def _joined(self, texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        each = words.flatten().dictionary_encode()
        ids = self.words.of_parts(each.dictionary) if self.words.letters else self.words.of_each(each.dictionary)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(each.indices)), b"")

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes of ``dtype``; null counts as empty."""
        texts = texts.fill_null("")
        if not self.by_word:
            return pa.array([self.words.ids(text) for text in texts.to_pylist()], pa.binary())
        if len(self.words) > MAX_WORDS:
            self.words.renew()
        return self._joined(texts)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, as ``encode_all`` gives them."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer."""
    return TextEncoder(definition)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read once by the driver; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that Python copies of texts stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def in_slices_of(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, or of one row where a value is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
