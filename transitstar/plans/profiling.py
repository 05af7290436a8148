"""Data-quality profiles of the landed tables.

Each report is one or two aggregations over a landed table. Value-level
rules (date keys, lenient integers, outcome labels, hashed keys) are applied
to the grouped distinct values, after the partial aggregation has shrunk the
data, not to every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.keys import surrogate_key, trip_outcome
from transitstar.functions.parsing import date_key, lenient_int, trip_date, trip_date_key, utc_date
from transitstar.functions.text import has_replacement_char
from transitstar.operators.joins import lookup_join
from transitstar.operators.quality import duplicates, split_repeated, uniqueness
from transitstar.plans import sql_fragments as sql
from transitstar.sources.landing import TRIP_COLUMNS, Landing

LATE_AFTER_DAYS = 45

# Identifying columns each landed table is expected to have.
TABLE_KEYS = (
    ("trip_log", ("source_file", "line_no")),
    ("csv_headers", ("source_file",)),
    ("run_folders", ("dataset", "run_id")),
    ("raw_lines", ("source_file", "line_no")),
    ("operator_snapshots", ("run_id", "tipo_de_dia")),
    ("interruption_codes", ("codigo_evento",)),
    ("day_types", ("tipo_de_dia",)),
    ("operator_dim_prior", ("sk_empresa",)),
    ("operator_dim_prior", ("codigo_empresa",)),
)

# Text columns checked for damage from a wrong character encoding, per table;
# None means every string column but the file name.
ENCODING_CHECKED = (
    ("trip_log", None),
    ("operator_snapshots", ("tipo_de_dia", "descricao")),
    ("raw_lines", ("line",)),
    ("interruption_codes", ("codigo_evento", "codigo_viagem", "descricao")),
    ("day_types", ("tipo_de_dia", "descricao")),
    ("csv_headers", ("header_line",)),
)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is one value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def trip_date_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct raw trip-date text with its ``yyyyMMdd`` key (NULL when invalid)."""
    counts = _value_counts(Landing(spark, landing_dir).trip_log(), "viagem")
    return counts.select("viagem", trip_date_key(F.col("viagem")).alias("data_viagem"), "rows")


def lenient_int_cast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct raw passenger-count text read as an integer by the lenient rule."""
    counts = _value_counts(Landing(spark, landing_dir).trip_log(), "total_usuarios")
    return counts.select("total_usuarios", lenient_int(F.col("total_usuarios")).alias("as_int"), "rows")


def decode_trip_outcome(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct occurrence code with its outcome label."""
    counts = _value_counts(Landing(spark, landing_dir).trip_log(), "ocorrencia")
    return counts.select("ocorrencia", trip_outcome(F.col("ocorrencia")).alias("realizacao_viagem"), "rows")


def operator_surrogate_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct raw company code of the trip log with its hashed surrogate key."""
    counts = _value_counts(Landing(spark, landing_dir).trip_log(), "empresa_operadora")
    return counts.select("empresa_operadora", surrogate_key("empresa_operadora").alias("sk"), "rows")


def uniqueness_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each landed table's identifying columns really identify its rows."""
    landing = Landing(spark, landing_dir)
    checks = [
        uniqueness(landing.table(t), list(keys), table_name=t, key_columns=",".join(keys))
        for t, keys in TABLE_KEYS
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trip-log file lines read more than once, most repeated first, fifty at most."""
    return duplicates(Landing(spark, landing_dir).trip_log(), ["source_file", "line_no"], 50)


def _unpivot(df: DataFrame, columns: list[str], name_col: str = "column_name") -> DataFrame:
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("_kv")
    ).select(f"_kv.{name_col}", "_kv.value")


def column_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Nulls, empty and blank texts, distinct values and longest value of each trip-log text column.

    The columns are unpivoted into (column, value) pairs and counted per
    distinct pair (partial aggregation first), then summed per column: one
    shuffle of distinct pairs instead of one distinct-count per column.
    """
    trips = Landing(spark, landing_dir).trip_log()
    pairs = _unpivot(trips, list(TRIP_COLUMNS)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    v = F.col("value")
    profile = pairs.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when((v != "") & v.rlike(r"(?U)^\s+\z"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("blanks"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    return profile


def encoding_issue_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Values holding the Unicode replacement character, per table and checked column, zeros included."""
    landing = Landing(spark, landing_dir)
    parts = []
    checked = []
    for table, columns in ENCODING_CHECKED:
        df = landing.table(table)
        if columns is None:
            columns = tuple(
                f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "source_file"
            )
        checked += [(table, c) for c in columns]
        hit = _unpivot(df, list(columns)).where(has_replacement_char(F.col("value")))
        parts.append(
            hit.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("rows_affected"), F.countDistinct("value").alias("distinct_affected")
            ).withColumn("table_name", F.lit(table))
        )
    found = reduce(DataFrame.unionByName, parts)
    names = spark.createDataFrame(checked, "table_name string, column_name string")
    return names.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("rows_affected", F.lit(0)).cast("bigint").alias("rows_affected"),
        F.coalesce("distinct_affected", F.lit(0)).cast("bigint").alias("distinct_affected"),
    )


def interruption_code_catalog_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Defects of the interruption-code lookup: non-integer codes, repeated codes, unknown outcomes."""
    codes = Landing(spark, landing_dir).table("interruption_codes").withColumn(
        "_int", lenient_int(F.col("codigo_evento"))
    )
    repeats = codes.where(F.col("_int").isNotNull()).groupBy("_int").agg(F.count(F.lit(1)).alias("_n"))
    flagged = codes.join(repeats, "_int", "left")
    outcome = F.col("codigo_viagem")
    issues = F.array(
        F.when(F.col("_int").isNull(), F.lit("not_integer")),
        F.when(F.col("_n") >= 2, F.lit("repeated")),
        F.when(~F.coalesce(outcome.isin("VN", "VI"), F.lit(False)), F.lit("unknown_outcome")),
    )
    return (
        flagged.select(F.explode(issues).alias("issue"), "codigo_evento")
        .where(F.col("issue").isNotNull())
        .groupBy("issue", "codigo_evento")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def day_type_code_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per integer day-type code used by trips: trips, raw spellings, and whether the lookup has it."""
    landing = Landing(spark, landing_dir)
    per_raw = _value_counts(landing.trip_log(), "tipo_dia").withColumn(
        "codigo_tipo_dia", lenient_int(F.col("tipo_dia"))
    )
    per_code = per_raw.groupBy("codigo_tipo_dia").agg(
        F.sum("rows").cast("bigint").alias("trips"),
        F.count("tipo_dia").cast("bigint").alias("raw_forms"),
    )
    known = (
        landing.table("day_types")
        .select(lenient_int(F.col("tipo_de_dia")).alias("codigo_tipo_dia"))
        .where(F.col("codigo_tipo_dia").isNotNull())
        .distinct()
        .withColumn("in_lookup", F.lit(True))
    )
    joined = lookup_join(per_code, known, ["codigo_tipo_dia"], "left")
    return joined.select(
        "codigo_tipo_dia", "trips", "raw_forms", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup")
    )


TRIP_IDENTITY = ("viagem", "linha", "sublinha", "pc", "saida", "veiculo")


def duplicate_trips_across_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips (same date, line, sub-line, control point, departure, vehicle) found at two or more file lines."""
    trips = Landing(spark, landing_dir).trip_log()
    complete = reduce(lambda a, c: a & F.col(c).isNotNull(), TRIP_IDENTITY[1:], F.col(TRIP_IDENTITY[0]).isNotNull())
    placed = trips.where(complete).select(*TRIP_IDENTITY, "source_file", "line_no")
    # Most trips were sent once; only the others are grouped by their texts.
    _, sent_again = split_repeated(placed, F.xxhash64(*TRIP_IDENTITY))
    positions = sent_again.distinct()
    per_file = positions.groupBy(*TRIP_IDENTITY, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    per_trip = per_file.groupBy(*TRIP_IDENTITY).agg(
        F.sum("_n").cast("bigint").alias("positions"), F.count(F.lit(1)).cast("bigint").alias("files")
    )
    return per_trip.where(F.col("positions") >= 2)


def late_trip_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trip-log file: rows with a valid trip date, the longest arrival lag, and rows over 45 days late."""
    trips = Landing(spark, landing_dir).trip_log()
    d = trip_date(F.col("viagem"))
    lagged = trips.select(
        "source_file",
        "arrived_at",
        date_key(d).alias("_key"),
        F.datediff(utc_date(F.col("arrived_at")), d).alias("_lag"),
    )
    return lagged.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("_key").cast("bigint").alias("dated_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_DAYS, 1)).cast("bigint").alias("late_rows"),
        F.min("_key").alias("min_trip_date_key"),
        F.max("_key").alias("max_trip_date_key"),
    )


# Reference SQL (DuckDB, landed tables as views) for the profiles above.
TRIP_DATE_KEY_SQL = f"""
SELECT viagem, {sql.trip_date_key('viagem')} AS data_viagem, count(*) AS rows
FROM trip_log GROUP BY viagem
"""

LENIENT_INT_CAST_SQL = f"""
SELECT total_usuarios, {sql.lenient_int('total_usuarios')} AS as_int, count(*) AS rows
FROM trip_log GROUP BY total_usuarios
"""

DECODE_TRIP_OUTCOME_SQL = """
SELECT ocorrencia,
       CASE WHEN ocorrencia = 'VN' THEN 'Viagem Não Realizada'
            WHEN ocorrencia = 'VI' THEN 'Viagem Interrompida' ELSE 'Desconhecido' END AS realizacao_viagem,
       count(*) AS rows
FROM trip_log GROUP BY ocorrencia
"""

UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"CAST((SELECT count(*) FROM {t}) AS BIGINT) AS total, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS BIGINT) AS distinct_values, "
    f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS passed"
    for t, k in TABLE_KEYS
)

DUPLICATE_REPORT_SQL = """
SELECT source_file, line_no, count(*) AS occurrences FROM trip_log
GROUP BY source_file, line_no HAVING count(*) > 1
ORDER BY occurrences DESC, source_file, line_no LIMIT 50
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s+$')) AS blanks, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM trip_log"
    for c in TRIP_COLUMNS
)

INTERRUPTION_CODE_CATALOG_CHECK_SQL = f"""
WITH c AS (SELECT *, {sql.lenient_int('codigo_evento')} AS code FROM interruption_codes),
rep AS (SELECT code, count(*) AS n FROM c WHERE code IS NOT NULL GROUP BY code)
SELECT issue, codigo_evento, count(*) AS rows FROM (
  SELECT 'not_integer' AS issue, codigo_evento FROM c WHERE code IS NULL
  UNION ALL SELECT 'repeated', codigo_evento FROM c JOIN rep USING (code) WHERE rep.n >= 2
  UNION ALL SELECT 'unknown_outcome', codigo_evento FROM c
    WHERE codigo_viagem IS NULL OR codigo_viagem NOT IN ('VN', 'VI')
) GROUP BY issue, codigo_evento
"""

DAY_TYPE_CODE_COVERAGE_SQL = f"""
WITH t AS (SELECT {sql.lenient_int('tipo_dia')} AS code, tipo_dia FROM trip_log),
k AS (SELECT DISTINCT {sql.lenient_int('tipo_de_dia')} AS code FROM day_types)
SELECT t.code AS codigo_tipo_dia, count(*) AS trips, count(DISTINCT tipo_dia) AS raw_forms,
       t.code IS NOT NULL AND t.code IN (SELECT code FROM k WHERE code IS NOT NULL) AS in_lookup
FROM t GROUP BY t.code
"""

DUPLICATE_TRIPS_ACROSS_FILES_SQL = """
SELECT viagem, linha, sublinha, pc, saida, veiculo,
       count(DISTINCT (source_file, line_no)) AS positions, count(DISTINCT source_file) AS files
FROM trip_log
WHERE viagem IS NOT NULL AND linha IS NOT NULL AND sublinha IS NOT NULL AND pc IS NOT NULL
  AND saida IS NOT NULL AND veiculo IS NOT NULL
GROUP BY viagem, linha, sublinha, pc, saida, veiculo
HAVING count(DISTINCT (source_file, line_no)) >= 2
"""

LATE_TRIP_ROWS_SQL = f"""
WITH t AS (SELECT source_file, arrived_at, {sql.trip_date('viagem')} AS d FROM trip_log)
SELECT source_file, min(arrived_at) AS arrived_at, count(d) AS dated_rows,
       CAST(max(datediff('day', d, CAST(timezone('UTC', arrived_at) AS DATE))) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE datediff('day', d, CAST(timezone('UTC', arrived_at) AS DATE)) > 45) AS late_rows,
       min({sql.date_key('d')}) AS min_trip_date_key, max({sql.date_key('d')}) AS max_trip_date_key
FROM t GROUP BY source_file
"""

ENCODING_ISSUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE contains({c}, chr(65533))) AS rows_affected, "
    f"count(DISTINCT {c}) FILTER (WHERE contains({c}, chr(65533))) AS distinct_affected FROM {t}"
    for t, cols in (("trip_log", TRIP_COLUMNS),) + tuple(x for x in ENCODING_CHECKED if x[1] is not None)
    for c in cols
)
