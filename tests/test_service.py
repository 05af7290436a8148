"""As-of joins, overlapping intervals, daily series, corrections and forecasts on hand-made rows."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from transitstar.functions.parsing import DATE_TEXT
from transitstar.operators.intervals import merged_intervals, peak_overlap
from transitstar.operators.joins import as_of_join
from transitstar.operators.series import filled_days, usual_for_weekday, weekday_forecast
from transitstar.plans.corrections import POSITION, publish_current_trips
from transitstar.plans.demand import operator_service_drops, passengers_per_line_day
from transitstar.sources.lake import Lake
from transitstar.sources.landing import TRIP_SCHEMA


@pytest.mark.parametrize("salt_buckets", [None, 4])
def test_as_of_join_takes_the_version_valid_at_the_time(spark, salt_buckets):
    versions = spark.createDataFrame(
        [(1, 20, "b", 1), (1, 10, "a", 2), (1, 20, "c", 3), (2, 50, None, 4), (None, 5, "lost", 5), (3, None, "lost", 6)],
        "code int, since int, name string, run int",
    )
    rows = [("r1", 1, 15), ("r2", 1, 20), ("r3", 1, 99), ("r4", 1, 3), ("r5", 2, 60), ("r6", 9, 60), ("r7", 1, None), ("r8", None, 7), ("r9", 3, 7), ("r1", 1, 15)]
    joined = as_of_join(spark.createDataFrame(rows, "id string, code int, day int"), versions, "code", "day", "since", salt_buckets)
    assert joined.columns == ["id", "code", "day", "since", "name", "run"]
    found = Counter((r.id, r.since, r.name) for r in joined.collect())
    assert found == Counter([
        ("r1", 10, "a"), ("r1", 10, "a"), ("r2", 20, "c"), ("r3", 20, "c"), ("r4", 10, "a"), ("r5", 50, None),
        ("r6", None, None), ("r7", None, None), ("r8", None, None), ("r9", None, None),
    ])


def test_intervals_match_a_count_of_every_point(spark):
    rng = random.Random(3)
    rows = [(k % 3, k % 7, a := rng.randint(0, 60), a + rng.randint(-2, 15)) for k in range(300)] + [(9, 1, None, 5), (9, 1, 5, 5)]
    df = spark.createDataFrame(rows, "company int, vehicle int, start int, end int")
    busy = {(c, v, m) for c, v, a, b in rows if a is not None for m in range(a, b)}

    merged = merged_intervals(df, ["company", "vehicle"]).collect()
    points = [(r.company, r.vehicle, m) for r in merged for m in range(r.start, r.end)]
    assert len(points) == len(set(points)) and set(points) == busy
    assert all((r.company, r.vehicle, r.end) not in busy for r in merged)

    active = Counter((c, m) for c, _, m in busy)
    expected = {c: min((-n, m) for (k, m), n in active.items() if k == c) for c in {c for c, _ in active}}
    found = peak_overlap(merged_intervals(df, ["company", "vehicle"]), ["company"]).collect()
    assert {r.company: (-r.peak, r.peak_at) for r in found} == expected


def test_usual_value_of_a_weekday(spark):
    start = date(2025, 3, 3)
    values = [10, 12, 0, 20, 3, 30]
    rows = [("a", start + timedelta(weeks=k), v) for k, v in enumerate(values) if v] + [("b", date(2024, 1, 1), 5)]
    filled = filled_days(spark.createDataFrame(rows, "k string, day date, n int"), ["k"], "day", "n", start, start + timedelta(days=41))
    assert filled.count() == 42 and {r.k for r in filled.collect()} == {"a"}
    mondays = usual_for_weekday(filled, ["k"], "day", "n").where(F.weekday("day") == 0).orderBy("day").collect()
    assert [r.n for r in mondays] == values
    assert [r.usual for r in mondays] == [None, None, None, None, (10 + 12) / 2, 10]


def test_forecast_learns_weekdays_and_ignores_the_future(spark):
    first = date(2025, 9, 1)
    past = [("busy", first - timedelta(days=k), 0 if k % 7 == 1 else 70) for k in range(1, 200)]
    past += [("once", date(2025, 8, 29), 56), (None, date(2025, 8, 29), 5)]
    schema = "line string, day date, n int"

    def forecast(rows):
        df = weekday_forecast(spark.createDataFrame(rows, schema), "line", "day", "n", date(2025, 1, 1), first, 14)
        return {(r.line, r.day): r.forecast for r in df.collect()}

    found = forecast(past)
    assert len(found) == 28 and {line for line, _ in found} == {"busy", "once"}
    sundays = [v for (line, day), v in found.items() if line == "busy" and day.weekday() == 6]
    assert max(sundays) < 2 and all(65 < v < 75 for (line, day), v in found.items() if line == "busy" and day.weekday() != 6)
    assert 5 < sum(v for (line, _), v in found.items() if line == "once") < 20
    assert forecast(past + [("busy", first, 9999), ("new", first, 5)]) == found
    assert forecast([("new", first, 5)]) == {}


def trip(spark, rows):
    """Made-up trips: file, line, arrival day, vehicle, passengers."""
    filled = [
        (f, n, datetime(2025, 2, day), "01/01/2025", "10", "0", "1", "08:00", "08:30", vehicle, passengers, None, None, "1", "5,0", "671")
        for f, n, day, vehicle, passengers in rows
    ]
    return spark.createDataFrame(filled, TRIP_SCHEMA)


def test_later_records_replace_earlier_ones(spark):
    trips = trip(spark, [
        ("a", 1, 1, "7", "10"), ("b", 5, 3, "7", "11"), ("c", 2, 3, "7", "12"), ("c", 9, 3, "7", "13"), ("c", 9, 3, "7", "13"),
        ("a", 2, 1, None, "1"), ("b", 6, 3, None, "2"), ("a", 3, 1, "8", "5"),
    ])
    lake = Lake.fresh(spark)
    current = {(r.source_file, r.line_no): r.replaced for r in publish_current_trips(lake, trips).collect()}
    assert current == {("c", 9): 3, ("a", 2): 0, ("b", 6): 0, ("a", 3): 0}
    replaced = lake.table(lake.name("silver", "viagem_substituida")).collect()
    assert {(r.source_file, r.line_no) for r in replaced} == {("a", 1), ("b", 5), ("c", 2)} and len(replaced) == 3
    assert {(r.replaced_by_file, r.replaced_by_line) for r in replaced} == {("c", 9)}
    assert len(current) + sum(current.values()) == trips.select(*POSITION).distinct().count()
    assert publish_current_trips(Lake.fresh(spark), trips.limit(0)).count() == 0


def test_passengers_of_a_line_and_day(spark):
    trips = trip(spark, [("a", 1, 1, "7", "10"), ("a", 1, 1, "7", "10"), ("a", 2, 1, "7", "-4"), ("a", 3, 1, "7", "301"), ("a", 4, 1, "7", " 5.9 "), ("a", 5, 1, "7", None)])
    assert [tuple(r) for r in passengers_per_line_day(trips).collect()] == [("10", date(2025, 1, 1), 15)]


def test_forecast_parses_each_date_once_a_read(spark):
    trips = trip(spark, [("a", 1, 1, "7", "10")])
    expected = weekday_forecast(passengers_per_line_day(trips), "linha", "day", "passengers", date(2025, 1, 1), date(2025, 9, 1), 30)
    plan = expected.where("forecast > 0")._jdf.queryExecution().optimizedPlan().toString()
    scans = plan.count("LogicalRDD") + plan.count("LocalRelation")
    assert 0 < scans <= 2 and plan.count(DATE_TEXT) == scans
    assert expected.count() == 30


@pytest.mark.parametrize("query", [operator_service_drops])
def test_reports_parse_each_date_once_a_read(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    reads = sum("Relation [" in line and "viagem#" in line for line in plan.split("\n"))
    assert 0 < reads <= 2 and plan.count(DATE_TEXT) == reads
