"""Languages of made-up texts, held-out accuracy on documents, and odd rows."""

import os

from transitstar.llm.languages import LanguageModel, count_trigrams, document_languages, document_mixtures

ENGLISH = "the house on the hill was sold when they moved to another town with their children"
GERMAN = "das haus auf dem berg wurde verkauft als sie mit ihren kindern in eine andere stadt zogen"
SPANISH = "la casa de la colina fue vendida cuando ellos se mudaron a otra ciudad con sus hijos"


def model(spark):
    rows = [("en", ENGLISH), ("de", GERMAN), ("es", SPANISH), (None, ENGLISH), ("en", None)]
    return LanguageModel.fit(spark.createDataFrame(rows, "lang string, text string"))


def test_single_and_mixed_texts(spark):
    rows = [(1, ENGLISH.upper()), (2, GERMAN), (3, f"{SPANISH}. {SPANISH}. {GERMAN}"), (4, "their children"), (5, f"{ENGLISH} {GERMAN} {SPANISH} " * 300)]
    found = document_mixtures(spark.createDataFrame(rows, "doc_id bigint, text string"), model(spark))
    found = {r.doc_id: r for r in found.collect()}
    assert [x.lang for x in found[1].languages] == ["en"] and found[1].score == 1
    assert found[2].lang_pred == "de" and found[4].lang_pred == "en"
    assert [x.lang for x in found[3].languages] == ["es", "de"] and 0.55 < found[3].score < 0.75
    assert {x.lang for x in found[5].languages} == {"en", "de", "es"} and all(0.25 < x.share < 0.42 for x in found[5].languages)


def test_texts_without_letters_and_repeated_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 !? 3.5", "x"), (None, GERMAN, "x"), (4, ENGLISH, "x"), (4, ENGLISH, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, languages string")
    found = document_mixtures(docs, model(spark)).select("doc_id", "lang_pred", "score").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "de", "en", "en"]
    assert [r.score for r in found[:3]] == [0, 0, 0]


def test_no_labelled_texts(spark):
    empty = LanguageModel.fit(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, ENGLISH)], "doc_id bigint, text string")
    assert document_mixtures(docs, empty).first().lang_pred == "und"
    assert document_mixtures(docs.limit(0), model(spark)).count() == 0


def test_counts_cover_every_trigram(spark):
    rows = [("en", "ab, abc"), ("en", "ABC"), ("de", "x" * 3_000_000)]
    counts = count_trigrams(spark.createDataFrame(rows, "lang string, text string"))
    assert {r.lang: r.n for r in counts.groupBy("lang").sum("n").toDF("lang", "n").collect()} == {"en": 8, "de": 3_000_000}


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs.where("lang is not null"), "doc_id")
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 300 and right >= 0.97 * total
