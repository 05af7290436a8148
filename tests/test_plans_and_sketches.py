"""Plan shapes (no Python evaluation, broadcast lookups, pruned scans) and sketch accuracy."""

from pyspark.sql import functions as F

from transitstar.plans import model, profiling, reports
from transitstar.sources.landing import Landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_lookup_broadcasts_dimension_and_stays_in_jvm(spark, sf001):
    landing = Landing(spark, sf001)
    plan = _plan(model.keyed_trips(landing).groupBy("sk_empresa").count())
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_value_profile_reads_one_column(spark, sf001):
    plan = _plan(profiling.trip_date_keys(spark, sf001))
    assert "ReadSchema: struct<viagem:string>" in plan


def test_vehicle_estimate_within_five_percent(spark, sf001):
    approx = {(r["month_key"], r["sk_empresa"]): r["vehicles_estimate"]
              for r in reports.approx_distinct_vehicles_per_operator_month(spark, sf001).collect()}
    trips = model.keyed_trips(Landing(spark, sf001)).withColumn("month_key", (F.col("sk_data") / 100).cast("int"))
    exact = {(r[0], r[1]): r[2] for r in trips.groupBy("month_key", "sk_empresa").agg(F.countDistinct("veiculo")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_passenger_percentiles_within_rank_tolerance(spark, sf001):
    import math

    got = {r["linha"]: r for r in reports.approx_passenger_percentiles_per_line(spark, sf001).collect()}
    from transitstar.functions.parsing import lenient_int

    p = lenient_int(F.col("total_usuarios"))
    rows = Landing(spark, sf001).trip_log().select("linha", F.when(p >= 0, p).alias("p")).where("p is not null")
    values = {}
    for r in rows.collect():
        values.setdefault(r["linha"], []).append(r["p"])
    assert set(values) == set(got)
    for line, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[line]["counted_trips"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[line][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
