"""The layered build: reruns, layer choice, retention of bronze runs, and the gold check."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from transitstar.operators.quality import CheckFailed
from transitstar.plans import build, jobs
from transitstar.sources.lake import OPEN_FILES, Lake
from transitstar.sources.landing import Landing

AT = dt.datetime(2025, 10, 16, 3, tzinfo=dt.timezone.utc)


def _lake(spark, tmp_path, tag):
    dbs = {k: f"{v}_{tag}" for k, v in {"bronze": "b", "silver": "s", "gold": "g", "common": "c"}.items()}
    return Lake(spark, str(tmp_path / tag), databases=dbs)


def test_rerun_gives_same_tables(spark, sf0001, tmp_path):
    lake, landing = _lake(spark, tmp_path, "rerun"), Landing(spark, sf0001)
    first = {r["table_name"]: r["row_count"] for r in build.run_layers(lake, landing, "all", AT).collect()}
    dim1 = sorted(map(tuple, lake.table(lake.name("gold", "dim_empresa")).collect()), key=str)
    second = {r["table_name"]: r["row_count"] for r in build.run_layers(lake, landing, "ALL", AT).collect()}
    dim2 = sorted(map(tuple, lake.table(lake.name("gold", "dim_empresa")).collect()), key=str)
    assert first == second and dim1 == dim2
    assert first["trip_fact"] == landing.trip_log().count()
    runs = lake.table(lake.name("bronze", "mapa_controle_operacional")).select("run_id").distinct().collect()
    assert [r[0] for r in runs] == ["2025-10-16T03-00-00Z"]


def test_unknown_layer_fails_before_writing(spark, sf0001, tmp_path):
    lake = _lake(spark, tmp_path, "badlayer")
    with pytest.raises(ValueError):
        build.run_layers(lake, Landing(spark, sf0001), "platinum", AT)
    assert not lake.exists(lake.name("bronze", "mapa_controle_operacional"))


def test_single_layer(spark, sf0001, tmp_path):
    lake = _lake(spark, tmp_path, "silveronly")
    build.run_layers(lake, Landing(spark, sf0001), "bronze", AT)
    report = build.run_layers(lake, Landing(spark, sf0001), "silver", AT)
    assert {r["layer"] for r in report.collect()} == {"silver"}
    assert not lake.exists(lake.name("gold", "fato_viagem"))


def test_silver_without_bronze_fails(spark, sf0001, tmp_path):
    lake = _lake(spark, tmp_path, "nobronze")
    with pytest.raises(RuntimeError, match="mapa_controle_operacional"):
        build.run_layers(lake, Landing(spark, sf0001), "silver", AT)
    assert not lake.exists(lake.name("silver", "mapa_controle_operacional"))


def test_bronze_retention_drops_old_runs(spark, sf0001, tmp_path):
    lake, landing = _lake(spark, tmp_path, "retention"), Landing(spark, sf0001)
    days = [AT - dt.timedelta(days=d) for d in (10, 9, 8, 7, 0)]
    rows = landing.table("day_types")
    for at in days:
        build.ingest_snapshot(lake, rows, "tipo_dia", "tipo_dia", at, listing=None)
    runs = sorted(r[0] for r in lake.table(lake.name("bronze", "tipo_dia")).select("run_id").distinct().collect())
    # The newest three runs stay, and nothing older than three days beyond them.
    assert runs == sorted(at.strftime("%Y-%m-%dT%H-%M-%SZ") for at in days[-3:])


def test_gold_check_raises_on_repeated_keys(spark, tmp_path):
    lake = _lake(spark, tmp_path, "check")
    bad = spark.createDataFrame([(1, "1", "a", AT), (1, "2", "b", AT)],
                                "sk_empresa bigint, codigo_empresa string, nome_empresa string, _data_processamento timestamp")
    lake.publish(bad, lake.name("gold", "dim_empresa"))
    with pytest.raises(CheckFailed):
        build.check_gold(lake)


def test_incremental_refresh_equals_full_rebuild(spark, sf0001, tmp_path):
    from transitstar.plans import model

    lake, landing = _lake(spark, tmp_path, "incr"), Landing(spark, sf0001)
    dim = model.operator_dimension(landing, AT)
    trips = landing.trip_log()
    since = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    name = lake.name("gold", "fato_viagem")
    old = trips.where(F.col("arrived_at") < F.lit(since))
    lake.publish(model.trip_fact(model.silver_trips(old), dim, AT), name, partition_by=["sk_data"])
    root = lake.location(name).replace("file:", "")

    def files():
        import os

        return {
            (d, f, os.path.getsize(os.path.join(root, d, f)), os.path.getmtime(os.path.join(root, d, f)))
            for d in os.listdir(root) if d.startswith("sk_data=") for f in os.listdir(os.path.join(root, d))
        }

    before = files()
    touched = {f"sk_data={r[0]}" for r in model.silver_trips(trips.where(F.col("arrived_at") >= F.lit(since)))
               .select("data_viagem").distinct().collect() if r[0] is not None}
    build.refresh_trip_fact(lake, trips, dim, since, AT)
    after = files()
    untouched = {x for x in before if x[0] not in touched and "__HIVE_DEFAULT_PARTITION__" not in x[0]}
    assert untouched and untouched <= after
    full = model.trip_fact(model.silver_trips(trips), dim, AT)
    stored = lake.table(name).select(*full.columns)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_csv_files_land_as_a_run(spark, tmp_path):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    lake = _lake(spark, tmp_path, "csv")
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up company files; the second lists its columns in the other order.
    (folder / "a.csv").write_text("\ufeffTIPO DE DIA;DESCRICAO\n1;Alfa\n2;Beta\n", encoding="utf-8")
    (folder / "b.csv").write_text("DESCRICAO;TIPO DE DIA\nGama;3\n", encoding="utf-8")
    run = build.bronze_csv_files(lake, str(folder / "*.csv"), "empresa_operadora", AT)
    assert run.columns == ["tipo_de_dia", "descricao", "processing_timestamp", "run_id"]
    # Combined by position: the reordered file is read as it stands.
    assert sorted((r[0], r[1]) for r in run.collect()) == [("1", "Alfa"), ("2", "Beta"), ("Gama", "3")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        build.bronze_csv_files(lake, str(folder / "*.csv"), "empresa_operadora", AT, strict_headers=True).collect()


def test_lake_stays_under_its_root(spark, tmp_path):
    names = {"gold": "g_rooted"}
    Lake(spark, str(tmp_path / "one"), names).name("gold", "t")
    Lake(spark, str(tmp_path / "one"), names).name("gold", "t")
    with pytest.raises(ValueError):
        Lake(spark, str(tmp_path / "two"), names).name("gold", "t")


def test_later_job_leaves_earlier_result_readable(spark, sf0001):
    first = jobs.silver_operators(spark, sf0001)
    rows = first.count()
    jobs.silver_operators(spark, sf0001)
    assert len(first.collect()) == rows


def test_incremental_job_keeps_files_of_a_stored_fact(spark, sf0001, tmp_path):
    lake = _lake(spark, tmp_path, "incrjob")
    jobs.trip_fact(spark, sf0001, lake)
    fact = lake.name("gold", "fato_viagem")

    def files():
        rows = lake.table(fact).select("sk_data", F.input_file_name().alias("file")).distinct().collect()
        return {(r["sk_data"], r["file"]) for r in rows}

    before = files()
    touched = {r[0] for r in jobs.trip_fact_incremental(spark, sf0001, lake).select("sk_data").distinct().collect()}
    untouched = {x for x in before if x[0] not in touched}
    assert untouched and untouched <= files()


def test_silver_lookups_from_newest_valid_bronze_run(spark, sf0001, tmp_path):
    lake, landing = _lake(spark, tmp_path, "frombronze"), Landing(spark, sf0001)
    build.run_layers(lake, landing, "bronze", AT)
    table = lake.name("bronze", "empresa_operadora")
    expected = lake.table(table).count()
    # A made-up run whose name sorts last but is no run id.
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (run_id = 'tmp')")
    report = build.run_layers(lake, landing, "silver", AT)
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert counts["silver_operators"] == expected > 0
    assert counts["silver_day_types"] == lake.table(lake.name("bronze", "tipo_dia")).count() > 0
    assert counts["silver_interruptions"] == lake.table(lake.name("bronze", "codigo_interrupcao_viagem")).count() > 0


def test_splitting_a_table_does_not_sort_its_rows(spark, monkeypatch):
    lake, seen, write = Lake.fresh(spark), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(int(spark.conf.get(OPEN_FILES))), write(*a, **k))[1])
    before = spark.conf.get(OPEN_FILES)
    even, odd = lake.name("silver", "even"), lake.name("silver", "odd")
    lake.publish_split(spark.range(9).selectExpr("id", "id % 2 = 0 AS is_even"), "is_even", even, odd)
    assert seen == [2] and spark.conf.get(OPEN_FILES) == before
    assert sorted(r.id for r in lake.table(even).collect()) == [0, 2, 4, 6, 8] and lake.table(odd).count() == 4
