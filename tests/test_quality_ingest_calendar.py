"""Uniqueness checks, delimited-line parsing, CSV reads and the calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitstar.operators.calendar import calendar_attributes, calendar_dimension, date_spine
from transitstar.operators.ingest import delimited_fields, header_names, parse_records
from transitstar.operators.quality import CheckFailed, duplicates, run_checks, split_repeated, uniqueness
from transitstar.sources.landing import read_delimited


@pytest.mark.parametrize("values,total,distinct,passed,report", [
    ([1, 2, None], 3, 3, True, []),
    ([1, 1, 1, 2, None, None], 6, 3, False, [(1, 3), (None, 2)]),
    ([], 0, 0, True, []),
])
def test_uniqueness(spark, values, total, distinct, passed, report):
    df = spark.createDataFrame([(v,) for v in values], "k int")
    row = uniqueness(df, ["k"]).first()
    assert (row["total"], row["distinct_values"], row["passed"]) == (total, distinct, passed)
    got = sorted(duplicates(df, ["k"]).collect(), key=lambda r: -r[1])
    assert [(r[0], r[1]) for r in got] == report


def test_run_checks_raises(spark):
    bad = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(CheckFailed):
        run_checks([(bad, ["k"], {"table_name": "t"})])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_delimited_fields(spark):
    # Lines made up for the test: quoted separators, short, long and blank lines.
    lines = _lines(spark, [("f", 1, "a;b;c;d"), ("f", 2, '1;;"x;y";'), ("f", 3, "2"), ("f", 4, "3;a;b;c;d"),
                           ("f", 5, ""), ("f", 6, "   ")])
    got = sorted((r["line_no"], r["position"], r["value"]) for r in delimited_fields(lines).collect())
    assert got == [(2, 1, "1"), (2, 2, None), (2, 3, "x;y"), (2, 4, None), (3, 1, "2"),
                   (4, 1, "3"), (4, 2, "a"), (4, 3, "b"), (4, 4, "c"), (4, 5, "d")]


def test_parse_records_by_each_files_header(spark):
    # Two made-up files listing the same columns in opposite orders.
    lines = _lines(spark, [("a.csv", 1, "\ufeffTIPO DE DIA;DESCRICAO"), ("a.csv", 2, "1;Um"), ("a.csv", 3, "2"),
                           ("a.csv", 4, "3;Tres;extra"), ("b.csv", 1, "DESCRICAO;TIPO DE DIA"),
                           ("b.csv", 2, "Quatro;4"), ("b.csv", 3, " ")])
    df = parse_records(lines)
    assert df.columns == ["source_file", "line_no", "tipo_de_dia", "descricao"]
    got = sorted((r["tipo_de_dia"], r["descricao"]) for r in df.collect())
    assert got == [("1", "Um"), ("2", None), ("3", "Tres"), ("4", "Quatro")]


def test_parse_records_rejects_colliding_headers(spark):
    lines = _lines(spark, [("a.csv", 1, "Linha;linha "), ("a.csv", 2, "1;2")])
    with pytest.raises(ValueError):
        parse_records(lines)


def test_header_names_flags_duplicates(spark):
    headers = spark.createDataFrame([("f", "Linha; linha;;X")], "source_file string, header_line string")
    got = sorted((r["position"], r["normalized_name"], r["is_duplicate"]) for r in header_names(headers).collect())
    assert got == [(1, "linha", True), (2, "linha", True), (3, "_c2", False), (4, "x", False)]


def test_read_delimited_csv(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "one.csv").write_text(" Viagem ;EMPRESA   Operadora;x\n01/02/2025;7;\n02/02/2025\n", encoding="utf-8")
    df = read_delimited(spark, str(folder / "*.csv"))
    assert df.columns == ["viagem", "empresa_operadora", "x"]
    assert sorted(tuple(r) for r in df.collect()) == [("01/02/2025", "7", None), ("02/02/2025", None, None)]


def test_calendar_rows(spark):
    cal = calendar_dimension(spark)
    assert cal.count() == 14976
    assert cal.where("fim_de_semana").count() == 4280
    picked = {r["sk_data"]: r for r in cal.where("sk_data in (20000101, 20000229, 20241230, 20250201, 20401231)").collect()}
    expected = {
        20000101: (2000, 52, 6, True, 1, 31, "01/2000"),
        20000229: (2000, 9, 2, False, 1, 29, "02/2000"),
        20241230: (2024, 1, 1, False, 4, 31, "12/2024"),
        20250201: (2025, 5, 6, True, 1, 28, "02/2025"),
        20401231: (2040, 1, 1, False, 4, 31, "12/2040"),
    }
    for k, e in expected.items():
        r = picked[k]
        assert (r["ano"], r["semana_ano"], r["dia_semana"], r["fim_de_semana"], r["trimestre"],
                r["ultimo_dia_mes"], r["mes_ano"]) == e


def test_date_spine_bounds(spark):
    spine = date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 2))
    assert [r[0] for r in spine.orderBy("data").collect()][0] == dt.date(2024, 2, 27)
    assert calendar_attributes(spine).count() == 5


def test_split_repeated_keeps_every_row_on_one_side(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), (None, 1), ("c", 3), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, n int")
    once, again = split_repeated(df, F.xxhash64("k"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted([("a", 1), (None, 1)], key=str)
    assert sorted(map(tuple, again.collect())) == [("b", 1), ("b", 2), ("c", 3), ("c", 3)]
