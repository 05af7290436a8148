"""Queries without reference SQL, checked against plain-Python versions over the same rows (sf0.01)."""

import datetime as dt
import re
from collections import Counter

import xxhash

from transitstar.functions.text import normalize_name
from transitstar.plans import headers, jobs
from transitstar.sources.landing import Landing


def split_line(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f or None)
    return out


def _data_lines(rows):
    return [r for r in rows if r["line_no"] > 1 and not re.fullmatch(r"\s*", r["line"])]


def test_delimited_scan_matches_python(spark, sf001):
    rows = Landing(spark, sf001).table("raw_lines").collect()
    expected = Counter(
        (r["source_file"], r["line_no"], i + 1, v)
        for r in _data_lines(rows) for i, v in enumerate(split_line(r["line"]))
    )
    got = Counter(tuple(r) for r in headers.delimited_scan(spark, sf001).collect())
    assert got == expected


import pytest


@pytest.mark.parametrize("dataset,job", [
    ("empresa_operadora", jobs.bronze_operator_ingest),
    ("tipo_dia", jobs.bronze_day_type_ingest),
    ("codigo_interrupcao_viagem", jobs.bronze_interruption_ingest),
])
def test_bronze_lookup_ingest_matches_python(spark, sf001, dataset, job):
    rows = [r for r in Landing(spark, sf001).table("raw_lines").collect() if r["dataset"] == dataset]
    names = {}
    for r in rows:
        if r["line_no"] == 1:
            names[r["source_file"]] = [normalize_name(n) for n in r["line"].split(";")]
    columns = sorted({n for ns in names.values() for n in ns})
    expected = Counter()
    for r in _data_lines(rows):
        values = dict(zip(names[r["source_file"]], split_line(r["line"])))
        expected[tuple(values.get(c) for c in columns)] += 1
    result = job(spark, sf001)
    assert set(result.columns) == set(columns) | {"processing_timestamp", "run_id"}
    got = Counter(tuple(r[c] for c in columns) for r in result.collect())
    assert got == expected
    assert {r["run_id"] for r in result.select("run_id").distinct().collect()} == {"2025-10-16T03-00-00Z"}


def _int(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d*)(?:\.\d*)?\s*", text)
    if not m or not re.search(r"\d", text):
        return None
    v = int((m.group(1) + (m.group(2) or "0")))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _sk(code):
    if code is None:
        return 42
    h = xxhash.xxh64_intdigest(code.encode(), seed=42)
    return h - (1 << 64) if h >= 1 << 63 else h
