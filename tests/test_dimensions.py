"""Dimension merge, unknown member, deduplication and key lookup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitstar.operators.dimensions import dedupe, ensure_member, lookup_key, merge
from transitstar.plans.model import merge_operators, operator_source

AT = dt.datetime(2025, 10, 16, 3, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DIM = "sk_empresa bigint, codigo_empresa string, nome_empresa string, _data_processamento timestamp"


def _source(spark):
    rows = [(1, "Alfa"), (2, "Beta Nova"), (2, "Beta Velha"), (7, "Gama"), (None, "Sem Codigo")]
    return operator_source(spark.createDataFrame(rows, "codigo_empresa int, nome_empresa string"))


def _target(spark):
    rows = [(11, "1", "Alfa", OLD), (22, "2", "Beta", OLD), (33, "3", "Extinta", OLD), (44, None, "Antiga", OLD),
            (None, "9", "Sem SK", OLD), (-1, "UNKNOWN", "Empresa Desconhecida", OLD)]
    return spark.createDataFrame(rows, DIM)


def _rows(df):
    return sorted(((r["codigo_empresa"] or ""), r["sk_empresa"], r["nome_empresa"]) for r in df.collect())


def test_sync_merge_cases(spark):
    result = merge_operators(_target(spark), _source(spark), AT, sync=True)
    assert _rows(result) == sorted([
        ("1", -928762887014768240, "Alfa"),
        ("2", 7921822167645060769, "Beta Nova"),
        ("7", -7434725489921472031, "Gama"),
        ("", 42, "Sem Codigo"),
        ("9", None, "Sem SK"),
        ("UNKNOWN", -1, "Empresa Desconhecida"),
    ])
    stamps = {r["codigo_empresa"]: r["_data_processamento"] for r in result.select(
        "codigo_empresa", F.unix_micros("_data_processamento").alias("_data_processamento")).collect()}
    assert stamps["9"] == int(OLD.timestamp() * 1_000_000)
    assert stamps["1"] == int(AT.timestamp() * 1_000_000)


def test_upsert_deletes_nothing(spark):
    result = merge_operators(_target(spark), _source(spark), AT, sync=False)
    codes = sorted(r["codigo_empresa"] or "" for r in result.collect())
    assert codes == sorted(["1", "2", "3", "", "", "9", "UNKNOWN", "7"])


def test_merge_is_idempotent(spark):
    once = merge_operators(_target(spark), _source(spark), AT)
    twice = merge_operators(once, _source(spark), AT)
    assert _rows(once) == _rows(twice)


def test_first_load_and_empty_source(spark):
    empty_target = spark.createDataFrame([], DIM)
    first = merge_operators(empty_target, _source(spark), AT)
    assert len(_rows(first)) == 5
    empty_source = spark.createDataFrame([], "sk_empresa bigint, codigo_empresa string, nome_empresa string")
    only_unknown = merge_operators(_target(spark), empty_source, AT)
    assert _rows(only_unknown) == [("9", None, "Sem SK"), ("UNKNOWN", -1, "Empresa Desconhecida")]


def test_merge_rejects_duplicate_source_keys(spark):
    src = spark.createDataFrame([(1, "1", "a"), (2, "1", "b")], "sk_empresa bigint, codigo_empresa string, nome_empresa string")
    with pytest.raises(ValueError):
        merge(_target(spark), src, ["codigo_empresa"], ["sk_empresa", "nome_empresa"])


def test_ensure_member_inserts_once(spark):
    dim = spark.createDataFrame([(5, "5", "x", OLD)], DIM)
    member = {"sk_empresa": -1, "codigo_empresa": "UNKNOWN", "nome_empresa": "Empresa Desconhecida"}
    once = ensure_member(dim, member, "sk_empresa", "_data_processamento", AT)
    twice = ensure_member(once, member, "sk_empresa", "_data_processamento", AT)
    assert once.where("sk_empresa = -1").count() == 1 and twice.where("sk_empresa = -1").count() == 1


def test_lookup_key_keeps_every_fact_row(spark):
    dim = merge_operators(_target(spark), _source(spark), AT)
    trips = spark.createDataFrame([("1",), ("1",), ("2",), ("7",), ("007",), ("3",), (None,), ("UNKNOWN",)], "code string")
    keyed = lookup_key(trips, dim, "code", "codigo_empresa", "sk_empresa")
    got = sorted(((r["code"] or ""), r["sk_empresa"]) for r in keyed.collect())
    assert got == sorted([("1", -928762887014768240), ("1", -928762887014768240), ("2", 7921822167645060769),
                          ("7", -7434725489921472031), ("007", -1), ("3", -1), ("", -1), ("UNKNOWN", -1)])


def test_dedupe_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 9), (None, "z", 1), (None, "y", 5)], "k int, s string, n int")
    got = {r["k"]: r["s"] for r in dedupe(df, ["k"]).collect()}
    assert got == {1: "a", None: "y"}


def test_salted_join_equals_broadcast_join(spark):
    from transitstar.operators.joins import lookup_join

    # A made-up hot key holding most rows, plus unmatched and NULL keys.
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", 10), ("cold", 20)], "k string, w int")
    for how in ("left", "inner", "left_semi", "left_anti"):
        broadcast = sorted(map(tuple, lookup_join(big, small, ["k"], how).collect()), key=str)
        salted = sorted(map(tuple, lookup_join(big, small, ["k"], how, salt_buckets=7).collect()),
                        key=str)
        assert salted == broadcast


def test_upsert_can_update_every_repeated_target_row(spark):
    from transitstar.operators.dimensions import merge

    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "code string, n int")
    source = spark.createDataFrame([("a", 9), ("c", 8)], "code string, n int")
    found = merge(target, source, ["code"], ["n"], collapse_repeated=False)
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 9), ("a", 9), ("b", 3), ("c", 8), (None, 4)]
