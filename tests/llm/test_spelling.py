"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from transitstar.llm.spelling import WordIndex, near_words, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def vocabulary():
    """Made-up words with many near ones, double letters, accents and a very long word."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(700)}
    return sorted(words | {"station", "statiom", "statio", "stattion", "z" * 3000, "z" * 3001, "ÿstation"})


@pytest.mark.parametrize("index_words", [40, 100_000])
def test_near_words_match_all_pairs(spark, index_words):
    counts = {w: 2 + len(w) * 7 % 5 + k % 3 for k, w in enumerate(vocabulary()) if len(w) >= 7}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint"), index_words).collect()
    expected = {}
    for a in counts:
        near = [b for b in counts if one_edit(a, b)]
        if near:
            best = min(near, key=lambda b: (-counts[b], b))
            expected[a] = (len(near), best, counts[best])
    assert len(found) == len(expected)
    assert {r.word: (r.n_near, r.near, r.near_n) for r in found} == expected


def test_index_finds_words_it_does_not_hold():
    words = ["station", "nations", "rations"]
    asked = ["stetion", "ñation!", "xxxxxxx", "rationss"]
    found = WordIndex(words).one_edit_away(asked, [4, 4, 4, 4])
    assert [(asked[a], words[b]) for a, b in zip(*found)] == [("stetion", "station")]


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"timetable": 400, "timetible": 30, "timetibel": 2, "timetibl": 3, "timetabel": 1, "short": 50, "distant": 5}
    rows = [(w, k) for w, n in counts.items() for k in range(n)] + [(None, 0)]
    found = spelling_groups(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        "timetable": (None, "timetable", 400, 1, None),
        "timetible": ("timetable", "timetable", 30, 2, 400),
        "timetibl": ("timetible", "timetable", 3, 2, 30),
        "timetibel": (None, "timetibel", 2, 1, None),
        "distant": (None, "distant", 5, 0, None),
    }
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
