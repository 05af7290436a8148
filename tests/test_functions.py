"""Column rules: lenient integers, date keys, labels, run ids, clock times, names, hashes."""

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitstar import functions as T


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    cases = {
        "7": 7, " 7 ": 7, "007": 7, "+7": 7, "1.9": 1, "-1.9": -1, "1.": 1, ".5": 0, "12.0": 12, "-1": -1,
        "abc": None, "": None, "1,5": None, "1e2": None, "2147483648": None, "NA": None, "\t42\n": 42,
        ".": None, "-": None, None: None, "9a": None, "0671": 671,
    }
    assert _eval(spark, list(cases), T.lenient_int) == list(cases.values())


def test_trip_date_key(spark):
    cases = {
        "01/02/2025": 20250201, "29/02/2024": 20240229, "31/02/2025": None, "2025-02-01": None, "": None,
        "1/2/2025": None, "01/02/25": None, " 01/02/2025": None, "01/02/2025 10:00": None, None: None,
        "01/02/2025\n": None, "31/12/2025": 20251231,
    }
    assert _eval(spark, list(cases), T.trip_date_key) == list(cases.values())


def test_trip_outcome(spark):
    cases = {"VN": "Viagem Não Realizada", "VI": "Viagem Interrompida", "vn": "Desconhecido",
             "VN ": "Desconhecido", "XX": "Desconhecido", None: "Desconhecido", "": "Desconhecido"}
    assert _eval(spark, list(cases), T.trip_outcome) == list(cases.values())


def test_run_ts(spark):
    import datetime as dt

    cases = ["2026-02-20T12-00-00Z", "tmp", "2026-13-20T12-00-00Z", "2025-02-30T00-00-00Z",
             "2025-01-01T00-00-60Z", "2025-01-01", "2025-01-01T00-00-00", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v string")
    micros = [r[0] for r in df.orderBy("i").select(F.unix_micros(T.run_ts(F.col("v")))).collect()]
    first = int(dt.datetime(2026, 2, 20, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == [first, None, None, None, None, None, None, None]


def test_clock_and_decimal(spark):
    assert _eval(spark, ["00:00", "23:59", "24:00", "7:05", "12:60", "12:30 ", None], T.clock_minutes) == [
        0, 1439, None, None, None, None, None]
    assert _eval(spark, ["12,45", "12.5", "7", "-1,0", "1,2,3", " 3", None], T.decimal_number) == [
        12.45, 12.5, 7.0, None, None, None, None]


def test_normalize_name_matches_column_rule(spark):
    headers = ["\ufeff Viagem ", "Tipo\u00a0Dia", "EMPRESA   Operadora", "Descrição", "Extensão (km)", "", "  "]
    expected = ["viagem", "tipo_dia", "empresa_operadora", "descrição", "extensão_(km)", "", ""]
    assert [T.normalize_name(h) for h in headers] == expected
    assert _eval(spark, headers, T.normalize_name_col) == expected


@settings(max_examples=50, deadline=None)
@given(st.text(alphabet=" \u00a0\ufeffAbÇé_x\t", max_size=12))
def test_normalize_name_idempotent(name):
    once = T.normalize_name(name)
    assert T.normalize_name(once) == once


def test_surrogate_key_is_xxh64_seed_42(spark):
    values = ["671", "0671", " 671 ", "UNKNOWN", "N/D", "", "Ônibus", "a" * 40, "12345678"]
    got = _eval(spark, values + [None], T.surrogate_key)
    expected = []
    for v in values:
        h = xxhash.xxh64_intdigest(v.encode("utf-8"), seed=42)
        expected.append(h - (1 << 64) if h >= 1 << 63 else h)
    assert got == expected + [42]


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    at = dt.datetime(2025, 3, 1, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.range(1).select(T.instant(at).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(T.utc_date("t")).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _python_int(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?)(\d*)(?:\.\d*)?[ \t\n\r\f\v]*", text)
    if not m or not re.search(r"\d", text):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2 ** 31) <= value < 2 ** 31 else None


def _python_date_key(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
        return None
    try:
        d = dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))
    except ValueError:
        return None
    return d.year * 10000 + d.month * 100 + d.day


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t+-.0123456789a,", max_size=14), min_size=50, max_size=200))
def test_lenient_int_matches_python(spark, values):
    assert _eval(spark, values, T.lenient_int) == [_python_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(
    st.tuples(st.integers(0, 35), st.integers(0, 14), st.integers(0, 2500)).map(
        lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]:04d}"),
    min_size=50, max_size=200,
))
def test_trip_date_key_matches_python(spark, values):
    assert _eval(spark, values, T.trip_date_key) == [_python_date_key(v) for v in values]
