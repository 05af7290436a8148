"""Delimited lines, near texts and company names, on hand-made rows."""

import csv

import pytest
from pyspark.sql import functions as F

from transitstar.functions.text import split_outside_quotes, unquote_field, without_accents
from transitstar.operators.similarity import near_texts
from transitstar.plans import jobs
from transitstar.plans.text import company_groups


def fields(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    split = df.select("i", F.transform(split_outside_quotes("line"), unquote_field).alias("f"))
    return [r.f for r in split.orderBy("i").collect()]


def test_lines_split_like_csv(spark):
    lines = ['1;"Alfa; Norte";B', ";;", "a", '"";x', '"say ""hi"";";2', ' padded ; "not quoted" ;', '"a";"b";"c;d"']
    assert fields(spark, lines) == [next(csv.reader([line], delimiter=";")) for line in lines]


def test_stray_quotes_are_letters(spark):
    lines = ['1;Alfa "Norte;B', '"open;2', '1;"x"y;z', ""]
    assert fields(spark, lines) == [["1", 'Alfa "Norte', "B"], ['"open', "2"], ["1", '"x"y', "z"], [""]]


def test_lines_with_very_many_quotes(spark):
    many = 20_000
    found = fields(spark, ['a"b;' * many, '"' * many + ";x", '"a;b";' * many, '""' * many])
    assert [len(f) for f in found] == [many + 1, 2, many + 1, 1]
    assert found[2][0] == "a;b" and found[1][0] == '"' * (many // 2 - 1)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[j] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_near_texts_match_all_pairs(spark):
    words = ["viacao norte sul", "viacao note sul", "viacao nortee sull", "expresso azul", "expreso azull", "expresso azul ii", "abcdef", "abcdeg",
             "abc", "abd", "aaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaaaaa", "", "x" * 400, "x" * 399 + "y"]
    df = spark.createDataFrame([(w,) for w in words] + [(None,), ("abc",)], "text string")
    expected = {(a, b): edit_distance(a, b) for a in words for b in words if edit_distance(a, b) <= min(3, min(len(a), len(b)) // 6)}
    found = near_texts(df, df).collect()
    assert len(found) == len(expected) and {(r.text, r.reference): r.distance for r in found} == expected


def test_company_names_that_mean_one_company(spark):
    written = {
        "Viação Ônibus Norte": ("register", 12), "Viacao Onibus Norte": ("report", 1), "VIAÇÃO  ÔNIBUS NORTE LTDA": ("report", 1),
        "Viação Ônibus Nrte": ("report", 1), "Via��o �nibus Norte": ("report", 1), "Viação Ônibus Sul": ("register", 12),
        "Viação Ônibus Leste (Filial)": ("register", 1), "Fretamento Azul": ("report", 9), "Fretamneto Azul": ("report", 1),
        "Fretamento Azull": ("report", 2), "?": ("report", 3), "": ("report", 1),
    }
    rows = [(name, source, n) for name, (source, n) in written.items()]
    found = company_groups(spark.createDataFrame(rows, "nome string, source string, rows int")).collect()
    keys = {r.nome: r.name_key for r in found}
    assert len(found) == len(keys) == len(written)
    assert [keys[n] for n in written] == ["viacao onibus norte"] * 5 + ["viacao onibus sul", "viacao onibus leste"] + ["fretamento azul"] * 3 + [None] * 2


def test_accents(spark):
    assert spark.range(1).select(without_accents(F.lit("Ação ÜÑÝ ß ø ł"))).first()[0] == "Acao UNY ß ø ł"


def test_an_empty_layer_name_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.layered_build(spark, sf0001, layer="")
