"""Repairs of the trip log: the current record of trips sent more than once, and the company of trips without a valid one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.parsing import lenient_int
from transitstar.functions.text import plain_label
from transitstar.llm.scratch import stored
from transitstar.operators.joins import lookup_join
from transitstar.operators.quality import split_repeated
from transitstar.plans import sql_fragments as sql
from transitstar.plans.history import registered_codes
from transitstar.sources.lake import Lake
from transitstar.sources.landing import Landing

# Columns that say which trip a record is about. Its other columns may be corrected later.
TRIP_IDENTITY = ("viagem", "linha", "sublinha", "pc", "saida", "veiculo")
POSITION = ("source_file", "line_no")


def _identified() -> Column:
    """Whether a record has every text that says which trip it is about."""
    return reduce(lambda a, c: a & F.col(c).isNotNull(), TRIP_IDENTITY[1:], F.col(TRIP_IDENTITY[0]).isNotNull())


def superseded_trips(trips: DataFrame) -> DataFrame:
    """The file lines that a later record of the same trip replaces, each with the line that replaced it.

    The latest arrival counts; ties go to the greatest file name, then the greatest line number. A record with a
    null in its identity can't be matched and is never replaced. Lines read twice are one.
    """
    records = trips.where(_identified()).select(*TRIP_IDENTITY, "arrived_at", *POSITION)
    latest = records.groupBy(*TRIP_IDENTITY).agg(
        F.max(F.struct("arrived_at", *POSITION)).alias("latest"), F.min(F.struct("arrived_at", *POSITION)).alias("earliest")
    )
    # Few trips are sent again, so what is joined back to the records is small.
    repeated = latest.where("latest != earliest").drop("earliest")
    return records.join(repeated, list(TRIP_IDENTITY)).where(
        (F.col("source_file") != F.col("latest.source_file")) | (F.col("line_no") != F.col("latest.line_no"))
    ).select(
        *POSITION, F.col("latest.source_file").alias("replaced_by_file"), F.col("latest.line_no").alias("replaced_by_line")
    ).distinct()


def publish_current_trips(lake: Lake, trips: DataFrame) -> DataFrame:
    """Store the current record of every trip, and the replaced ones in a table of their own; return the former.

    ``viagem_atual`` has the columns of ``trips`` and ``replaced``, the number of lines that the record replaced.
    ``viagem_substituida`` names each replaced line and its successor. Together they have every line once. Trips that were
    sent and read once, nearly all, are written as they are; only the others are compared.
    """
    same_trip = F.when(_identified(), F.xxhash64(*TRIP_IDENTITY)).otherwise(F.xxhash64(*POSITION))
    alone, several = split_repeated(trips, same_trip)
    several = stored(several, "trips-sent-again")
    replaced = lake.publish(superseded_trips(several), lake.name("silver", "viagem_substituida"))
    counts = replaced.groupBy(F.col("replaced_by_file").alias("source_file"), F.col("replaced_by_line").alias("line_no")).agg(
        F.count(F.lit(1)).alias("replaced")
    )
    lines = several.dropDuplicates(list(POSITION)).join(replaced, list(POSITION), "left_anti")
    current = lines.join(counts, list(POSITION), "left").select(
        *trips.columns, F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced")
    )
    alone = alone.withColumn("replaced", F.lit(0).cast("bigint"))
    return lake.publish(alone.union(current), lake.name("silver", "viagem_atual"))


def current_trips(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """One current record for each trip of the log; corrections that arrived later replace what was sent before."""
    return publish_current_trips(lake or Lake.fresh(spark), Landing(spark, landing_dir).trip_log())


def _majority(trips: DataFrame, label: str) -> DataFrame:
    """The company code that more than half of the trips with the same ``label`` carry, where there is one."""
    per_code = trips.where(F.col(label).isNotNull()).groupBy(label, "code").agg(F.count(F.lit(1)).alias("n"))
    totals = per_code.groupBy(label).agg(F.sum("n").alias("all"), F.max(F.struct("n", "code")).alias("top"))
    return totals.where(F.col("top.n") * 2 > F.col("all")).select(label, F.col("top.code").alias(f"by_{label}"))


def recovered_companies(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """The likely company of each trip whose company code is not among ``codes``, judged by who runs its line or vehicle.

    The line decides if one company runs more than half of its trips, else the vehicle by the same rule, else the code stays
    null. Only trips with a code of their own are evidence. Lines read twice are one trip.
    """
    lines = trips.dropDuplicates(list(POSITION)).select(
        *POSITION, "empresa_operadora", lenient_int("empresa_operadora").alias("code"),
        plain_label("linha").alias("linha"), plain_label("veiculo").alias("veiculo"),
    )
    known = codes.select(F.col("codigo_empresa").alias("code"))
    registered = lookup_join(lines, known, ["code"], "left_semi")
    lost = lookup_join(lines, known, ["code"], "left_anti")
    judged = lookup_join(lookup_join(lost, _majority(registered, "linha"), ["linha"]), _majority(registered, "veiculo"), ["veiculo"])
    return judged.select(
        *POSITION, "empresa_operadora", F.coalesce("by_linha", "by_veiculo").alias("codigo_empresa"),
        F.when(F.col("by_linha").isNotNull(), "linha").when(F.col("by_veiculo").isNotNull(), "veiculo").alias("evidence"),
    )


def trip_company_recovery(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips whose company code is missing or was never registered, with the company that most likely ran them."""
    landing = Landing(spark, landing_dir)
    return recovered_companies(landing.trip_log(), registered_codes(landing))


# Reference SQL (DuckDB, landed tables as views).
_CODE = sql.lenient_int("empresa_operadora")

TRIP_COMPANY_RECOVERY_SQL = f"""
WITH known AS (SELECT DISTINCT {sql.lenient_int('tipo_de_dia')} AS code FROM operator_snapshots WHERE {sql.run_ts('run_id')} IS NOT NULL),
t AS (SELECT DISTINCT source_file, line_no, empresa_operadora, {_CODE} AS code,
             NULLIF(upper(regexp_replace(linha, '^\\s+|\\s+$', '', 'g')), '') AS line,
             NULLIF(upper(regexp_replace(veiculo, '^\\s+|\\s+$', '', 'g')), '') AS vehicle FROM trip_log),
good AS (SELECT * FROM t WHERE code IN (SELECT code FROM known WHERE code IS NOT NULL)),
by_line AS (SELECT line, code FROM good g GROUP BY line, code HAVING count(*) * 2 > (SELECT count(*) FROM good o WHERE o.line = g.line)),
by_vehicle AS (SELECT vehicle, code FROM good g GROUP BY vehicle, code HAVING count(*) * 2 > (SELECT count(*) FROM good o WHERE o.vehicle = g.vehicle))
SELECT source_file, line_no, empresa_operadora, COALESCE(l.code, v.code) AS codigo_empresa,
       CASE WHEN l.code IS NOT NULL THEN 'linha' WHEN v.code IS NOT NULL THEN 'veiculo' END AS evidence
FROM t LEFT JOIN by_line l USING (line) LEFT JOIN by_vehicle v USING (vehicle)
WHERE t.code IS NULL OR t.code NOT IN (SELECT code FROM known WHERE code IS NOT NULL)
"""

CURRENT_TRIPS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM trip_log),
r AS (SELECT *, viagem IS NULL OR linha IS NULL OR sublinha IS NULL OR pc IS NULL OR saida IS NULL OR veiculo IS NULL AS alone,
             row_number() OVER w AS place, count(*) OVER (PARTITION BY viagem, linha, sublinha, pc, saida, veiculo) AS sent
      FROM lines WINDOW w AS (PARTITION BY viagem, linha, sublinha, pc, saida, veiculo
                              ORDER BY arrived_at DESC, source_file DESC, line_no DESC))
SELECT * EXCLUDE (alone, place, sent), CASE WHEN alone THEN 0 ELSE sent - 1 END AS replaced FROM r WHERE alone OR place = 1
"""
