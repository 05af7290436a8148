"""Streaming jobs: exactly-once ingest across restarts, running counts, and the watermark rule."""

import datetime as dt
import os

from pyspark.sql import functions as F

from transitstar.sources.landing import TRIP_COLUMNS, TRIP_SCHEMA
from transitstar.sources.lake import Lake
from transitstar.streaming import trips as streaming

UTC = dt.timezone.utc


def _file_rows(name, arrived, dates):
    # Made-up trip rows: one per trip date, with a repeated line in every file.
    rows = []
    for i, d in enumerate(dates, start=2):
        values = {c: None for c in TRIP_COLUMNS}
        values.update(viagem=d, linha="100", empresa_operadora="7", veiculo=f"V{i}")
        rows.append((name, i, arrived, *[values[c] for c in TRIP_COLUMNS]))
    rows.append(rows[0])
    return rows


FILES = [
    ("a.csv", dt.datetime(2025, 2, 1, tzinfo=UTC), ["10/01/2025", "20/01/2025", "bad"]),
    ("b.csv", dt.datetime(2025, 3, 1, tzinfo=UTC), ["15/02/2025", "01/01/2025", "20/01/2025"]),
    ("c.csv", dt.datetime(2025, 4, 1, tzinfo=UTC), ["10/03/2025", "10/01/2025", "14/01/2025", "15/01/2025"]),
    ("d.csv", dt.datetime(2025, 5, 1, tzinfo=UTC), ["01/02/2025", "08/02/2025", "09/02/2025"]),
]


def _land(spark, folder, files):
    for name, arrived, dates in files:
        df = spark.createDataFrame(_file_rows(name, arrived, dates), TRIP_SCHEMA)
        staging = os.path.join(folder + "_staging", name)
        df.coalesce(1).write.mode("overwrite").parquet(staging)
        for f in sorted(os.listdir(staging)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def _all_rows(spark):
    rows = [r for name, arrived, dates in FILES for r in _file_rows(name, arrived, dates)]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_ingest_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    table, ckpt = Lake.fresh(spark).name("bronze", "trips"), str(tmp_path / "ckpt")
    _land(spark, landing, FILES[:2])
    first = streaming.ingest_trip_files(spark, landing, table, ckpt).count()
    again = streaming.ingest_trip_files(spark, landing, table, ckpt).count()
    assert first == again == 8
    _land(spark, landing, FILES[2:])
    result = streaming.ingest_trip_files(spark, landing, table, ckpt)
    expected = _all_rows(spark)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_running_counts_equal_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    dim = spark.createDataFrame([(99, "7")], "sk_empresa bigint, codigo_empresa string")
    _land(spark, landing, FILES[:3])
    streaming.running_daily_counts(spark, landing, dim, str(tmp_path / "t"), str(tmp_path / "c"))
    _land(spark, landing, FILES[3:])
    got = streaming.running_daily_counts(spark, landing, dim, str(tmp_path / "t"), str(tmp_path / "c"))
    from transitstar.functions.parsing import trip_date_key

    batch = _all_rows(spark).groupBy(trip_date_key(F.col("viagem")).alias("sk_data")).count()
    def key(t):
        return (t[0] is None, t[0] or 0, t[1])

    assert sorted(((r["sk_data"], r["trips"]) for r in got.collect()), key=key) == sorted(
        ((r["sk_data"], r["count"]) for r in batch.collect()), key=key)


def _expected_watermark(delay=31):
    import collections

    out = collections.defaultdict(lambda: [0, 0])
    latest = None
    for name, arrived, dates in FILES:
        rows = [d for d in dates] + [dates[0]]
        parsed = []
        for d in rows:
            try:
                parsed.append(dt.datetime.strptime(d, "%d/%m/%Y").date())
            except ValueError:
                continue
        mark = None if latest is None else latest - dt.timedelta(days=delay)
        for d in parsed:
            key = d.year * 10000 + d.month * 100 + d.day
            out[key][1 if mark is not None and d < mark else 0] += 1
        if parsed:
            latest = max([latest] + parsed) if latest else max(parsed)
    return sorted((k, a, b) for k, (a, b) in out.items())


def test_watermark_counts_match_rule_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    _land(spark, landing, FILES[:2])
    streaming.watermarked_daily_counts(spark, landing, table, ckpt)
    _land(spark, landing, FILES[2:])
    got = streaming.watermarked_daily_counts(spark, landing, table, ckpt)
    assert sorted(tuple(r) for r in got.select("sk_data", "accepted", "dropped").collect()) == _expected_watermark()


def test_watermark_result_does_not_depend_on_files_per_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, FILES)
    one = streaming.watermarked_daily_counts(spark, landing, str(tmp_path / "t1"), str(tmp_path / "c1"),
                                             max_files_per_trigger=1)
    three = streaming.watermarked_daily_counts(spark, landing, str(tmp_path / "t3"), str(tmp_path / "c3"),
                                               max_files_per_trigger=3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, three.collect())) == _expected_watermark()


def test_files_of_one_arrival_are_judged_alike_in_one_batch_or_two(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    march = dt.datetime(2025, 3, 1, tzinfo=UTC)
    # Made-up files; the second arrived with the first, whose late date must not count against it.
    _land(spark, landing, [("a.csv", march, ["28/02/2025"]), ("b.csv", march, ["01/01/2025"]),
                           ("c.csv", march + dt.timedelta(days=1), ["02/01/2025"])])
    for files in (1, 2):
        got = streaming.watermarked_daily_counts(spark, landing, str(tmp_path / f"t{files}"), str(tmp_path / f"c{files}"),
                                                 max_files_per_trigger=files)
        assert sorted(map(tuple, got.collect())) == [(20250101, 2, 0), (20250102, 0, 2), (20250228, 2, 0)]


def test_watermark_counts_without_files_are_empty(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    assert streaming.watermarked_daily_counts(spark, landing, str(tmp_path / "t"), str(tmp_path / "c")).count() == 0
