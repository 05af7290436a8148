"""Snapshot runs: retention, latest run, folder audit, and writing runs into a lake table."""

import datetime as dt

from pyspark.sql import functions as F

from transitstar.sources.lake import Lake
from transitstar.sources.snapshots import (
    expired_runs,
    folder_issues,
    latest_runs,
    read_run,
    write_snapshot,
)

NOW = dt.datetime(2026, 2, 20, 12, 0, tzinfo=dt.timezone.utc)


def _runs(spark, ids, complete=None):
    complete = complete or [True] * len(ids)
    rows = [("d", r if "T" in r or r == "tmp" else r, c) for r, c in zip(ids, complete)]
    return spark.createDataFrame(rows, "dataset string, run_id string, has_success_marker boolean")


def _bare(d):
    return d if "T" in d or not d[:4].isdigit() else d + "T00-00-00Z"


def _expired(spark, ids):
    df = _runs(spark, [_bare(i) for i in ids])
    return sorted(r["run_id"] for r in expired_runs(df, NOW).collect())


def test_retention_cases(spark):
    busy = ["2026-02-20T12-00-00Z", "2026-02-19T12-00-00Z", "2026-02-18T12-00-00Z", "2026-02-17T12-00-00Z",
            "2026-02-17T11-59-59Z"]
    assert _expired(spark, busy) == ["2026-02-17T11-59-59Z"]
    quiet = ["2026-02-20T12-00-00Z", "2026-02-10", "2026-02-01", "2026-01-01"]
    assert _expired(spark, quiet) == ["2026-01-01T00-00-00Z"]
    assert _expired(spark, ["2025-01-02", "2025-01-01"]) == []
    future = ["2026-03-01", "2026-02-01", "2026-01-15", "2026-01-01"]
    assert _expired(spark, future) == ["2026-01-01T00-00-00Z"]
    assert _expired(spark, ["2026-02-20T12-00-00Z", "tmp", "2026-13-20T12-00-00Z"]) == []


def test_retention_with_no_runs(spark):
    empty = spark.createDataFrame([], "dataset string, run_id string, has_success_marker boolean")
    assert expired_runs(empty, NOW).count() == 0


def test_retention_keeps_at_least_min_valid_runs(spark):
    ids = [f"2020-01-{d:02d}T00-00-00Z" for d in range(1, 10)] + ["tmp", "2020-02-30T00-00-00Z"]
    kept = _runs(spark, ids).count() - expired_runs(_runs(spark, ids), NOW).count()
    assert kept >= 3 + 2


def test_latest_run_ignores_invalid_and_incomplete(spark):
    df = _runs(spark, ["2026-01-01T00-00-00Z", "2026-02-01T00-00-00Z", "tmp", "2026-13-01T00-00-00Z",
                       "2027-01-01T00-00-00Z"], [True, True, True, True, False])
    assert [r["run_id"] for r in latest_runs(df).collect()] == ["2026-02-01T00-00-00Z"]


def test_folder_issues(spark):
    df = _runs(spark, ["tmp", "2026-13-01T00-00-00Z", "2026-03-01T00-00-00Z", "2026-01-01T00-00-00Z"],
               [False, True, True, True])
    got = sorted((r["run_id"], r["reason"]) for r in folder_issues(df, NOW).collect())
    assert got == [("2026-03-01T00-00-00Z", "future"), ("2026-13-01T00-00-00Z", "impossible"),
                   ("tmp", "incomplete"), ("tmp", "malformed")]


def test_write_snapshot_replaces_only_its_run_and_evolves_schema(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), databases={"bronze": "bronze_snap_test"})
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "code string, name string")
    at1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    at2 = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    r1 = write_snapshot(lake, first, "register", at1)
    r1_again = write_snapshot(lake, first, "register", at1)
    assert r1 == r1_again == "2025-01-01T00-00-00Z"
    assert read_run(lake, "register", r1).count() == 2
    second = spark.createDataFrame([("3", "c", "ativa")], "code string, name string, status string")
    r2 = write_snapshot(lake, second, "register", at2)
    table = lake.table(lake.name("bronze", "register"))
    assert sorted(table.columns) == sorted(["code", "name", "processing_timestamp", "status", "run_id"])
    assert read_run(lake, "register", r1).where(F.col("status").isNotNull()).count() == 0
    assert read_run(lake, "register", r2).first()["status"] == "ativa"
    lake.drop_partitions(lake.name("bronze", "register"), "run_id", [r1])
    assert [r[0] for r in table.select("run_id").distinct().collect()] == [r2]
