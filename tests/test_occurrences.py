"""Reasons, trips with measures, unreported occurrences, outages and recovered companies."""

from datetime import datetime, timedelta, timezone

import pytest
import xxhash

from compare import diff, duck
from transitstar.plans.corrections import recovered_companies
from transitstar.plans.occurrences import (
    TRIP_DETAILS_WITH_REASON_SQL, occurrence_report_reconciliation, reason_dimension, reason_rows, reconciled_occurrences, trip_detail_fact,
    trip_details,
)
from transitstar.sources.landing import TRIP_SCHEMA, Landing

UTC = timezone.utc


def test_reasons_have_stable_keys(spark):
    # Made-up reasons; U+FFFD stands for a letter lost to a wrong encoding.
    texts = ["Pneu furado", "  PNEU \t furado ", "pneu f\ufffdrado", "Relato do fiscal: Falta de motorista; Pane", " ", "", ";", None, "Pneu furado"]
    found = {r.justificativa: (r.sk_justificativa, r.categoria) for r in reason_rows(spark.createDataFrame([(t,) for t in texts], "justificativa string")).collect()}

    def key(text):
        n = xxhash.xxh64(text.encode(), seed=42).intdigest()
        return n - 2**64 if n >= 2**63 else n

    expected = {"pneu furado": "mecanica", "pneu f\ufffdrado": "mecanica", "relato do fiscal: falta de motorista; pane": "pessoal", ";": "sem_justificativa"}
    assert found == {t: (key(t), c) for t, c in expected.items()} | {"UNKNOWN": (-1, "nao_informado")}
    assert reason_rows(spark.createDataFrame([], "justificativa string")).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_details_match_reference_sql_through_the_dimension(spark, data_dir, folder):
    landing = f"{data_dir}/{folder}"
    reasons = reason_dimension(spark, landing).select("sk_justificativa", "justificativa")
    details = trip_detail_fact(spark, landing).join(reasons, "sk_justificativa").drop("sk_justificativa")
    assert diff(details, duck(landing), TRIP_DETAILS_WITH_REASON_SQL) is None


def test_reports_are_set_against_logged_occurrences(spark):
    # Made-up reports and trips.
    day = datetime(2025, 3, 1, 23, 59, tzinfo=UTC)
    reports = spark.createDataFrame(
        [("Alfa", day, "Pneu furado"), ("ALFA", day, "Pane"), ("Alfa", day + timedelta(minutes=1), "Pane"), ("?", day, None), (None, None, None)],
        "empresa_informada string, reported_at timestamp, motivo string",
    )
    trips = spark.createDataFrame(
        [("f", 1, "01/03/2025", "VN", "pneu", "007"), ("f", 1, "01/03/2025", "VN", "pneu", "007"), ("f", 2, "01/03/2025", "vn", "pneu", "7"),
         ("f", 3, "01/03/2025", None, "pneu", "7"), ("f", 4, "31/02/2025", "VI", " ", "x"), ("f", 5, "02/03/2025", "VI", "chuva", "7")],
        "source_file string, line_no bigint, viagem string, ocorrencia string, justificativa string, empresa_operadora string",
    )
    codes = spark.createDataFrame([("Alfa", 7), ("ALFA", 7)], "nome string, codigo_empresa int")
    assert {tuple(r) for r in reconciled_occurrences(reports, trips, codes).collect()} == {
        (7, 20250301, "mecanica", 2, 1, 1), (7, 20250302, "mecanica", 1, 0, 1), (7, 20250302, "clima", 0, 1, 0),
        (None, 20250301, "sem_justificativa", 1, 0, 1), (None, None, "sem_justificativa", 1, 1, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_report_and_occurrence_is_counted(spark, data_dir, folder):
    landing = f"{data_dir}/{folder}"
    found = occurrence_report_reconciliation(spark, landing)
    rows = found.collect()
    trips = Landing(spark, landing).trip_log().where("ocorrencia in ('VN', 'VI')")
    assert sum(r.reports for r in rows) == Landing(spark, landing).table("occurrence_reports").count()
    assert sum(r.logged for r in rows) == trips.select("source_file", "line_no").distinct().count()
    assert len({(r.codigo_empresa, r.sk_data, r.category) for r in rows}) == len(rows)
    assert sum(r.reports for r in rows if r.codigo_empresa is not None) > 0.5 * sum(r.reports for r in rows)


def test_company_of_a_line_or_vehicle(spark):
    rows = [("7", "L1", "V1"), ("07", " l1 ", "V2"), ("8", "L1", "V2"), ("8", "L2", "V2"), ("7", "L2", None),
            (None, "l1", "V2"), ("99", "L2", "v2 "), ("x", "L2", "V9"), ("", None, " "), (None, " ", "V1")]
    trips = spark.createDataFrame([("f", n, *r) for n, r in enumerate(rows)] * 2, "source_file string, line_no int, empresa_operadora string, linha string, veiculo string")
    found = recovered_companies(trips, spark.createDataFrame([(7,), (8,)], "codigo_empresa int")).collect()
    assert {(r.line_no, r.codigo_empresa, r.evidence) for r in found} == {
        (5, 7, "linha"), (6, 8, "veiculo"), (7, None, None), (8, None, None), (9, 7, "veiculo"),
    }
    assert len(found) == 5


def test_details_read_each_reason_once(spark):
    trips = spark.createDataFrame([], TRIP_SCHEMA + ", sk_data int, sk_empresa bigint")
    plan = trip_details(trips)._jdf.queryExecution().analyzed().toString()
    assert plan.count("lower(") == 1
