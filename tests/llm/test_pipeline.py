"""All stages of the corpus pipeline on a few made-up documents, and what each does with odd rows."""

import random
import time
from collections import Counter

import pytest

import corpus_pipeline
from transitstar.llm import decontaminate, main_text, near_copies, secrets

WORDS = "the a of river town people year light house small green road where when they found walked under over morning".split()


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(count))


def test_all_stages(spark, tmp_path):
    good = {k: prose(k, 60) for k in range(40)}
    bad = {100 + k: " ".join([w.upper() + "!!" for w in prose(k, 3).split()] * 20) for k in range(20)}
    question = "what is the name of the longest river that crosses the old town"
    # The credential is made up for this test.
    rows = [(k, t) for k, t in (good | bad).items()] + [
        (200, good[0]), (200, prose(900, 60)), (201, f"{prose(901, 40)} {question}"), (202, prose(902, 40) + " password: hunter22xyz"), (203, None), (204, ""),
    ]
    docs = [(k, t, "en", "web", len(t or ""), "own", 1) for k, t in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, secrets string, _rules int"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k in good] + [(k, 0, 0) for k in bad]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question), (2, "the")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    current, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = current.columns
        current = stage(spark, current, str(tmp_path)).checkpoint()
        assert current.columns == columns
        left[name] = Counter(r.doc_id for r in current.collect())
    assert not set(left["quality"]) & set(bad) and set(good) <= set(left["quality"])
    assert left["near copies"][0] == 1 and left["near copies"][200] == 1
    assert 201 in left["near copies"] and 201 not in left["benchmark"] and set(good) <= set(left["benchmark"])
    masked = {r.doc_id: r for r in current.collect()}
    assert masked[202].text.endswith("[SECRET]") and masked[202].n_chars == len(masked[202].text) and masked[202].secrets == "own"
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(masked)


def test_one_row_of_each_group_stays(spark):
    text, other = prose(1, 50), prose(2, 50)
    rows = [(5, text), (3, text), (3, other), (None, text), (3, text), (None, "alone in here"), (7, None), (7, None), (8, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter(map(tuple, near_copies.keep_one_of_each(docs).collect()))
    assert kept == Counter([(3, text), (3, other), (None, "alone in here"), (7, None), (7, None)])


def test_edited_copies_of_one_text_form_one_group(spark):
    base, rng = prose(5, 150).split(), random.Random(6)
    rows = [(0, " ".join(base))]
    for k in range(1, 150):
        words = list(base)
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_short_items_are_found_as_words(spark):
    docs = spark.createDataFrame([(1, "x the Answer y"), (2, "unanswered"), (3, "so, 4 2!"), (4, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "answer"), (2, "4  2"), (3, ""), (4, "answer")], "item_id bigint, text string")
    found = {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 0, 6, 12), (1, 4, 0, 6, 12), (3, 2, 0, 4, 7)}
    assert decontaminate.drop_leaking(docs, items).count() == 4


def test_secrets_leave_other_columns_alone(spark):
    # The credential is made up for this test.
    docs = spark.createDataFrame([("a", "token: abcdef12", 1, 2)], "secrets string, text string, _rules int, _row int")
    assert tuple(secrets.mask_secrets(docs).first()) == ("a", "[SECRET]", 1, 2)
    assert secrets.find_secrets(docs).columns == ["text", "_rules", "_row", "secrets"]


STORY = "<p>The story of the town and the river that runs through it is one that was told for years by all of them.</p>"


@pytest.mark.parametrize("name", ["elementor-widget", "text-navy", "market-share"])
def test_names_with_other_meanings_keep_their_text(name):
    assert main_text.main_text(f"<body><article><div class='{name}'>{STORY}</div></article></body>").startswith("The story")
    assert main_text.main_text(f"<body><div class='share-buttons'>{STORY}</div><main><p id={name}>{STORY}</main></body>").count("story") == 1


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div class=nav>x", "<script ", '<a "', "<form>x", "</div>", "<svg/>"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)) + STORY)
    assert time.process_time() - start < 5
