"""Spelling variants in a vocabulary: words one letter apart, grouped under the most frequent form.

Of two words that are one edit apart, one half of the first is untouched in the second. So each word is looked up
twice in an index of the vocabulary: its second half is matched exactly from the end and the search goes on to the
left with one error allowed, and the same from the start to the right. The index keeps the order of all
word endings (or, for the other direction, of all beginnings, read backwards), and what a search has matched
so far is an interval of ranks in it.

Spark deals the words out by the letters at their end or start, which two such words have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored

#: Shorter words take no part: too many of them are near each other by chance.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its misspelling.
FORM_RATIO = 10
#: Letters by which words are dealt out; the shorter half of a word has at least as many.
KEY_LETTERS = MIN_LETTERS // 2
#: Words in one index, at most about. Groups with more have several indexes, and are looked up in each.
INDEX_WORDS = 200_000
#: Words that small groups are gathered to.
GATHERED_WORDS = 50_000
END = 0


class WordIndex:
    """Ranks of all endings of some distinct words, each closed by an end mark.

    ``steps`` lists (letter before an ending, rank of the ending) in order. The place of such a pair is the rank of the
    ending that is longer by that letter, so a binary search extends a match to the left.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(codes, return_inverse=True)
        self.words, self.size = len(words), len(text)
        ends = np.flatnonzero(text == END)
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        left = ends[word] - np.arange(self.size)

        rank, width = text.astype(np.int64), 1
        while width <= left.max():
            after = np.minimum(np.arange(self.size) + width, self.size - 1)
            follows = np.where(left >= width, rank[after] + 1, 0)
            _, rank = np.unique(rank * (self.size + 1) + follows, return_inverse=True)
            width *= 2
        order = np.argsort(rank, kind="stable")
        self.before, self.word = np.where(order > 0, text[order - 1], END), word[order]
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def _backwards(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of each word from its end on, as numbers of this index, and the words' lengths."""
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        found = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        found = np.where(self.letters[found] == codes, found, len(self.letters))
        columns = np.arange(lengths.max() + 1)
        at = np.cumsum(lengths)[:, None] - 1 - columns
        return np.where(columns < lengths[:, None], found[np.maximum(at, 0)], END), lengths

    def _extended(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter to the left."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (interval, letter that may stand before its endings)."""
        count = len(self.letters)
        narrow = high - low < count
        owner, ranks = _spread(low, np.where(narrow, high, low))
        few = np.unique(owner * count + self.before[ranks])
        every = (np.flatnonzero(~narrow)[:, None] * count + np.arange(count)).ravel()
        owner, letter = np.divmod(np.concatenate([few, every]), count)
        return owner[letter != END], letter[letter != END]

    def one_edit_away(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) of words one edit apart that end in the same ``exact`` letters."""
        letters, lengths = self._backwards(words)
        exact = np.array(exact)
        query, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.words)
        edited, found = _none(), _none()
        for place in range(int(lengths.max()) + 1):
            # The matches without an error so far, of which those past the exact half may take one here.
            ready = np.flatnonzero(place >= exact[query])
            owner, letter = self._letters_before(low[ready], high[ready])
            branch = ready[owner]
            added = _kept((query[branch], *self._extended(letter, low[branch], high[branch])))
            inside = place < lengths[query]
            other = inside[branch] & (letter != letters[query[branch], place])
            replaced = (query[branch[other]], *self._extended(letter[other], low[branch[other]], high[branch[other]]))
            left_out = ready[inside[ready]]
            left_out = (query[left_out], low[left_out], high[left_out])

            # The ones with an error must match the rest exactly.
            edited = _joined(edited, added)
            done = place >= lengths[edited[0]]
            found = _joined(found, tuple(x[done] for x in edited))
            q, a, b = (x[~done] for x in edited)
            edited = _kept(_joined((q, *self._extended(letters[q, place], a, b)), replaced, left_out))
            query, low, high = query[inside], low[inside], high[inside]
            query, low, high = _kept((query, *self._extended(letters[query, place], low, high)))
        owner, starts = _spread(*self._extended(END, *found[1:]))
        pairs = np.unique(found[0][owner] * self.words + self.word[self.steps[starts]])
        return np.divmod(pairs, self.words)


def _none() -> tuple[np.ndarray, ...]:
    return (np.zeros(0, np.int64),) * 3


def _joined(*searches: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(x) for x in zip(*searches, strict=True))


def _kept(searches: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The searches (query, low, high) that still match something."""
    alive = searches[1] < searches[2]
    return tuple(x[alive] for x in searches)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every rank of every interval, with the interval's place."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each query, for rows sorted by group with the words of its index first.

    The words of a group that starts with ``<`` are reversed.
    """
    current, listed, index = None, [], None
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("group", "query", "word", "n")), strict=True)
        for (group, query), run in groupby(rows, itemgetter(0, 1)):
            if group != current:
                current, listed, index = group, [], None
            if not query:
                listed += [row[2:] for row in run]
                continue
            if not listed:
                continue
            index = index or WordIndex([word for word, _ in listed])
            reverse = group[0] == "<"
            words = [row[2] for row in run]
            exact = [len(w) // 2 if reverse else len(w) - len(w) // 2 for w in words]
            near: dict[int, list[tuple[int, str]]] = {}
            for k, place in zip(*(x.tolist() for x in index.one_edit_away(words, exact)), strict=True):
                word, n = listed[place]
                if not reverse:
                    near.setdefault(k, []).append((-n, word))
                elif not word.startswith(words[k][: len(words[k]) - exact[k]]):
                    # Words with the other half in common as well are found by that half.
                    near.setdefault(k, []).append((-n, word[::-1]))
            if near:
                best = [min(x) for x in near.values()]
                columns = [
                    pa.array([words[k][::-1] if reverse else words[k] for k in near]), pa.array([len(x) for x in near.values()], pa.int64()),
                    pa.array([-n for n, _ in best], pa.int64()), pa.array([word for _, word in best]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``n_near`` (how many of ``words`` are one edit away), and the most frequent of those with its ``near_n``.

    ``words`` has distinct words of at least ``MIN_LETTERS`` letters with their frequency ``n``. Of equally frequent
    near words the first in code-point order is named. Words without near ones are left out.
    """
    ends = words.selectExpr("'>' side", f"right(word, {KEY_LETTERS}) key", "word", "n")
    starts = words.selectExpr("'<' side", f"left(word, {KEY_LETTERS}) key", "reverse(word) word", "n")
    both = ends.union(starts)
    parts = both.groupBy("side", "key").agg(F.ceil(F.count("*") / index_words).alias("parts"))
    groups = 1 + words.count() // GATHERED_WORDS
    split = both.join(parts, ["side", "key"]).withColumn("own", F.expr("pmod(xxhash64(word), parts)"))
    group = f"concat(side, if(parts = 1, cast(pmod(xxhash64(key), {groups}) as string), concat(key, ' ', part)))"
    listed = split.withColumn("part", F.col("own")).selectExpr(f"{group} group", "false query", "word", "n")
    asked = split.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).selectExpr(f"{group} group", "true query", "word", "n")
    sent = listed.union(asked).repartition("group").sortWithinPartitions("group", "query")
    found = sent.mapInArrow(_looked_up, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("near"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).selectExpr("word", "n_near", "best.near", "-best.rank near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of ``forms`` (``word``, ``form``) lead to in the end.

    A form is far more frequent than its misspelling, so there are no circles. Every round doubles the steps taken.
    """
    found, open_rows = forms.select("word", F.col("form").alias("root")), True
    while open_rows:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        open_rows = not stepped.where("next is not null").isEmpty()
        found = stepped.drop("next")
    return found


def spelling_groups(occurrences: DataFrame) -> DataFrame:
    """The spelling variants among all words of ``occurrences`` (``word``, one row for each time it occurs).

    Takes words of at least seven letters that occur at least twice, ``n`` times each; null ones take no part. ``n_near`` counts
    those that differ in one inserted, deleted or replaced letter. ``form`` is the most frequent near word (``form_n``),
    if it is ten times as frequent or more, and else null. ``root`` is where the forms lead to, for most words themselves.
    """
    counted = occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= MIN_COUNT), "words")
    right = F.col("near_n") >= FORM_RATIO * F.col("n")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, F.col("near")).alias("form"), F.when(right, F.col("near_n")).alias("form_n"),
    )
    near = stored(near, "near-words")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
