"""Occurrences and their reasons: the reason dimension, the trip fact with measures, and what companies left unreported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.keys import surrogate_key
from transitstar.functions.parsing import date_key, decimal_number, lenient_int, trip_date_key, utc_date
from transitstar.functions.text import normalize_reason
from transitstar.operators.conform import computed_once
from transitstar.operators.joins import lookup_join
from transitstar.operators.quality import run_checks
from transitstar.plans import model
from transitstar.plans import sql_fragments as sql
from transitstar.plans.corrections import POSITION
from transitstar.plans.reports import trip_minutes
from transitstar.plans.text import company_codes, company_spellings, main_category
from transitstar.sources.lake import Lake
from transitstar.sources.landing import Landing

# The dimension row of trips without a reason.
UNKNOWN_REASON = {"sk_justificativa": -1, "justificativa": "UNKNOWN", "categoria": "nao_informado"}


def reason_rows(trips: DataFrame) -> DataFrame:
    """One row for each distinct reason, whatever its case and spacing, and one for trips without a reason.

    A reason's key is a hash of its text, so it is the same in every build.
    """
    texts = trips.select(normalize_reason("justificativa").alias("justificativa")).where("justificativa != ''").distinct()
    reasons = texts.select(
        surrogate_key("justificativa").alias("sk_justificativa"), "justificativa", main_category("justificativa").alias("categoria")
    )
    unknown = trips.sparkSession.range(1).select(*[F.lit(v).alias(c) for c, v in UNKNOWN_REASON.items()])
    return reasons.union(unknown.withColumn("sk_justificativa", F.col("sk_justificativa").cast("bigint")))


def reason_dimension(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the reason dimension, and fail if two reasons share a key."""
    lake = lake or Lake.fresh(spark)
    name = lake.name("gold", "dim_justificativa")
    stored = lake.publish(reason_rows(Landing(spark, landing_dir).trip_log()), name)
    run_checks([(stored, ["sk_justificativa"], {"table_name": name, "column_name": "sk_justificativa"})])
    return stored


def trip_details(keyed: DataFrame) -> DataFrame:
    """Fact rows with measures from trips that have ``sk_data`` and ``sk_empresa``; what can't be read is null.

    The reason's key is computed as the dimension does, so no join is needed.
    """
    reason, passengers = F.col("_reason"), F.col("_passengers")
    read = {"_reason": normalize_reason("justificativa"), "_passengers": lenient_int("total_usuarios")}
    return computed_once(trip_minutes(keyed), read).select(
        *POSITION, "sk_data",
        (F.floor(F.col("_dep") / 60) * 100 + F.col("_dep") % 60).cast("int").alias("sk_hora"),
        "sk_empresa",
        F.col("linha").alias("codigo_linha"),
        lenient_int("tipo_dia").alias("codigo_tipo_dia"),
        F.when(reason != "", surrogate_key(reason)).otherwise(F.lit(UNKNOWN_REASON["sk_justificativa"])).cast("bigint").alias("sk_justificativa"),
        F.when(passengers >= 0, passengers).alias("passageiros"),
        decimal_number("extensao").alias("km"),
        F.col("_duration").cast("int").alias("minutos"),
        F.when(F.col("ocorrencia") == "VN", 1).otherwise(0).alias("nao_realizada"),
        F.when(F.col("ocorrencia") == "VI", 1).otherwise(0).alias("interrompida"),
    )


def trip_detail_fact(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the trip fact with measures, partitioned by date: one row for each row of the trip log."""
    lake = lake or Lake.fresh(spark)
    details = trip_details(model.keyed_trips(Landing(spark, landing_dir)))
    return lake.publish(details, lake.name("gold", "fato_viagem_detalhe"), partition_by=["sk_data"])


def reconciled_occurrences(reports: DataFrame, trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Inspectors' reports beside the occurrences that companies logged, by company, day and category.

    ``codes`` has the company code (``codigo_empresa``) of each name (``nome``) that means one company. Reports and
    trips whose company, day or category is unknown form groups of their own, so every one of them is counted.
    """
    group = ["codigo_empresa", "sk_data", "category"]
    reported = reports.groupBy(
        F.col("empresa_informada").alias("nome"), date_key(utc_date("reported_at")).alias("sk_data"), main_category("motivo").alias("category")
    ).agg(F.count(F.lit(1)).alias("reports"))
    reported = lookup_join(reported, codes, ["nome"]).select(*group, "reports", F.lit(0).cast("bigint").alias("logged"))
    lines = trips.where(F.col("ocorrencia").isin("VN", "VI")).dropDuplicates(list(POSITION))
    logged = lines.groupBy(
        lenient_int("empresa_operadora").alias("codigo_empresa"), trip_date_key("viagem").alias("sk_data"),
        main_category("justificativa").alias("category"),
    ).agg(F.lit(0).cast("bigint").alias("reports"), F.count(F.lit(1)).alias("logged"))
    both = reported.union(logged).groupBy(*group).agg(F.sum("reports").alias("reports"), F.sum("logged").alias("logged"))
    return both.withColumn("unlogged", F.greatest(F.col("reports") - F.col("logged"), F.lit(0).cast("bigint")))


def occurrence_report_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Occurrences that inspectors reported and companies left out of their trip log, by company, day and category.

    Inspectors write company names by hand, so a name is first matched with the register.
    """
    landing = Landing(spark, landing_dir)
    codes = company_codes(company_spellings(landing))
    return reconciled_occurrences(landing.table("occurrence_reports"), landing.trip_log(), codes)


# Reference SQL (DuckDB, landed tables as views): the detail fact with each reason's text in place of its key.
_DEP, _ARR, _PASSENGERS = sql.clock_minutes("saida"), sql.clock_minutes("chegada"), sql.lenient_int("total_usuarios")

TRIP_DETAILS_WITH_REASON_SQL = f"""
WITH {sql.keyed_trips_ctes()}
SELECT source_file, line_no, sk_data, CAST({_DEP} // 60 * 100 + {_DEP} % 60 AS INTEGER) AS sk_hora, sk_empresa,
       linha AS codigo_linha, {sql.lenient_int('tipo_dia')} AS codigo_tipo_dia,
       CASE WHEN {_PASSENGERS} >= 0 THEN {_PASSENGERS} END AS passageiros,
       CASE WHEN regexp_matches(extensao, '^\\d+([,.]\\d+)?$') THEN CAST(replace(extensao, ',', '.') AS DOUBLE) END AS km,
       CASE WHEN {_ARR} < {_DEP} THEN {_ARR} + 1440 ELSE {_ARR} END - {_DEP} AS minutos,
       CASE WHEN ocorrencia = 'VN' THEN 1 ELSE 0 END AS nao_realizada, CASE WHEN ocorrencia = 'VI' THEN 1 ELSE 0 END AS interrompida,
       COALESCE(NULLIF(lower(regexp_replace(regexp_replace(justificativa, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), ''), 'UNKNOWN') AS justificativa
FROM kt
"""
