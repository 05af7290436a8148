"""Build jobs runnable as ``job(spark, landing_dir)``.

Each runs one table job of the build at the packaged build instant and returns
the published rows. It writes to the given lake, or else to a fresh one with
databases of its own (:meth:`transitstar.sources.lake.Lake.fresh`).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.keys import instant
from transitstar.plans import build, model
from transitstar.plans import sql_fragments as sql
from transitstar.plans.model import OPERATOR_DATASET, RUN_INSTANT
from transitstar.sources.lake import DEFAULT_DATABASES, Lake
from transitstar.sources.landing import Landing

# Files arriving at or after this instant count as new for the incremental fact refresh.
INCREMENTAL_SINCE = datetime(2025, 9, 1, tzinfo=timezone.utc)


def _open(spark: SparkSession, landing_dir: str, lake: Lake | None) -> tuple[Lake, Landing]:
    return lake or Lake.fresh(spark), Landing(spark, landing_dir)


def bronze_trip_ingest(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land every trip-log row as a new bronze run, then expire old runs."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.bronze_trips(lake, landing, RUN_INSTANT)


def bronze_operator_ingest(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Parse the landed company-register CSV lines into a new bronze run."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.bronze_lookup(lake, landing, OPERATOR_DATASET, RUN_INSTANT)


def bronze_day_type_ingest(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Parse the landed day-type CSV lines into a new bronze run."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.bronze_lookup(lake, landing, model.DAY_TYPE_DATASET, RUN_INSTANT)


def bronze_interruption_ingest(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Parse the landed interruption-code CSV lines into a new bronze run."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.bronze_lookup(lake, landing, model.INTERRUPTION_DATASET, RUN_INSTANT)


def silver_trips(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the typed silver trip table."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.publish_silver_trips(lake, landing.trip_log())


def silver_operators(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the typed silver company table from the newest complete register run."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.publish_silver_operators(lake, landing)


def silver_day_types(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the typed silver day-type table."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.publish_silver_day_types(lake, landing)


def silver_interruptions(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the typed silver interruption-code table."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.publish_silver_interruptions(lake, landing)


def calendar_dimension(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the calendar dimension (2000-01-01 to 2040-12-31)."""
    lake, _ = _open(spark, landing_dir, lake)
    return build.publish_calendar(lake, RUN_INSTANT)


def _operator_dimension(lake: Lake, landing: Landing, sync: bool = True) -> DataFrame:
    build.publish_silver_operators(lake, landing)
    return build.publish_operator_dimension(lake, landing.table("operator_dim_prior"), RUN_INSTANT, sync)


def operator_dimension(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge the newest company register into the prior company dimension (with deletes)."""
    lake, landing = _open(spark, landing_dir, lake)
    return _operator_dimension(lake, landing)


def operator_merge_upsert(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Upsert the newest company register into the prior company dimension (no deletes)."""
    lake, landing = _open(spark, landing_dir, lake)
    return _operator_dimension(lake, landing, sync=False)


def trip_fact(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the full trip fact, partitioned by date key."""
    lake, landing = _open(spark, landing_dir, lake)
    build.publish_silver_trips(lake, landing.trip_log())
    _operator_dimension(lake, landing)
    return build.publish_trip_fact(lake, RUN_INSTANT)


def trip_fact_incremental(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Refresh the fact's date partitions touched by files landed since 2025-09-01.

    A lake without a stored fact first gets the build of the earlier files. The
    touched partitions are then rebuilt from all files; others keep their
    files. Returns the rebuilt partitions as stored.
    """
    lake, landing = _open(spark, landing_dir, lake)
    dim = _operator_dimension(lake, landing)
    trips = landing.trip_log()
    name = lake.name("gold", "fato_viagem")
    if not lake.exists(name):
        earlier = model.silver_trips(trips.where(F.col("arrived_at") < instant(INCREMENTAL_SINCE)))
        lake.publish(model.trip_fact(earlier, dim, RUN_INSTANT), name, partition_by=[build.FACT_PARTITION])
    refreshed = build.refresh_trip_fact(lake, trips, dim, INCREMENTAL_SINCE, RUN_INSTANT)
    return refreshed.select("sk_data", "sk_empresa", "codigo_linha", "_data_processamento")


def gold_check_suite(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the company dimension, then check its surrogate key is unique (raise if not)."""
    lake, landing = _open(spark, landing_dir, lake)
    _operator_dimension(lake, landing)
    return build.check_gold(lake, f"{DEFAULT_DATABASES['gold']}.dim_empresa")


def layered_build(spark: SparkSession, landing_dir: str, layer: str = "all", lake: Lake | None = None) -> DataFrame:
    """Run the whole build (or one layer) and report rows per table."""
    lake, landing = _open(spark, landing_dir, lake)
    return build.run_layers(lake, landing, layer, RUN_INSTANT)


# Reference SQL (DuckDB, landed tables as views) for the jobs above.
_STAMP = "TIMESTAMPTZ '2025-10-16 03:00:00+00'"

BRONZE_TRIP_INGEST_SQL = f"""
SELECT *, {_STAMP} AS processing_timestamp, '2025-10-16T03-00-00Z' AS run_id FROM trip_log
"""

SILVER_TRIPS_SQL = f"""
SELECT {sql.trip_date_key('viagem')} AS data_viagem, linha AS numero_linha,
       empresa_operadora AS codigo_empresa, tipo_dia FROM trip_log
"""

SILVER_OPERATORS_SQL = f"""
WITH {sql.operator_dimension_ctes()}
SELECT {sql.lenient_int('tipo_de_dia')} AS codigo_empresa, descricao AS nome_empresa
FROM operator_snapshots WHERE run_id = (SELECT run_id FROM latest_run)
"""

SILVER_DAY_TYPES_SQL = f"""
SELECT {sql.lenient_int('tipo_de_dia')} AS codigo_tipo_dia, descricao AS tipo_dia FROM day_types
"""

SILVER_INTERRUPTIONS_SQL = f"""
SELECT {sql.lenient_int('codigo_evento')} AS codigo_evento,
       CASE WHEN codigo_viagem = 'VN' THEN 'Viagem Não Realizada'
            WHEN codigo_viagem = 'VI' THEN 'Viagem Interrompida' ELSE 'Desconhecido' END AS realizacao_viagem,
       descricao FROM interruption_codes
"""

CALENDAR_DIMENSION_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS data FROM generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY) g(x))
SELECT {sql.date_key('data')} AS sk_data, data, CAST(year(data) AS INTEGER) AS ano,
       CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       CAST(weekofyear(data) AS INTEGER) AS semana_ano, {sql.iso_weekday('data')} AS dia_semana,
       isodow(data) >= 6 AS fim_de_semana, CAST(quarter(data) AS INTEGER) AS trimestre,
       CAST(day(last_day(data)) AS INTEGER) AS ultimo_dia_mes, strftime(data, '%m/%Y') AS mes_ano,
       {_STAMP} AS _data_processamento
FROM d
"""

OPERATOR_DIMENSION_SQL = f"""
WITH {sql.operator_dimension_ctes()}
SELECT sk_empresa, codigo_empresa, nome_empresa, _data_processamento FROM dim
"""

OPERATOR_MERGE_UPSERT_SQL = f"""
WITH {sql.operator_dimension_ctes(sync=False)}
SELECT sk_empresa, codigo_empresa, nome_empresa, _data_processamento FROM dim
"""

TRIP_FACT_SQL = f"""
WITH {sql.keyed_trips_ctes()}
SELECT sk_data, sk_empresa, linha AS codigo_linha, {_STAMP} AS _data_processamento FROM kt
"""

TRIP_FACT_INCREMENTAL_SQL = f"""
WITH {sql.keyed_trips_ctes()},
touched AS (SELECT DISTINCT sk_data FROM kt WHERE arrived_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00')
SELECT sk_data, sk_empresa, linha AS codigo_linha, {_STAMP} AS _data_processamento FROM kt
WHERE sk_data IN (SELECT sk_data FROM touched WHERE sk_data IS NOT NULL)
   OR (sk_data IS NULL AND EXISTS (SELECT 1 FROM touched WHERE sk_data IS NULL))
"""

GOLD_CHECK_SUITE_SQL = f"""
WITH {sql.operator_dimension_ctes()}
SELECT 'gold_mobilidade.dim_empresa' AS table_name, 'sk_empresa' AS column_name,
       count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT sk_empresa FROM dim)) AS distinct_values,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT sk_empresa FROM dim)) AS passed FROM dim
"""

_DATA_LINES = "(SELECT count(*) FROM raw_lines WHERE dataset = '{d}' AND line_no > 1 AND NOT regexp_matches(line, '^\\s*$'))"

# Company codes and names of the landed CSV lines, each file's fields in the order of its own header.
_REGISTER_LINES = """(
  SELECT fields[list_position(names, 'tipo_de_dia')] AS tipo_de_dia, fields[list_position(names, 'descricao')] AS descricao
  FROM (SELECT source_file, [NULLIF(replace(regexp_replace(f, ';$', ''), '"', ''), '')
                             for f in regexp_extract_all(line, '(?:[^;"]|"[^"]*")*(?:;|$)')] AS fields
        FROM raw_lines WHERE dataset = 'empresa_operadora' AND line_no > 1 AND NOT regexp_matches(line, '^\\s*$'))
  JOIN (SELECT source_file, [regexp_replace(lower(trim(replace(replace(n, chr(65279), ''), chr(160), ' '))), '\\s+', '_', 'g')
                             for n in string_split(line, ';')] AS names
        FROM raw_lines WHERE dataset = 'empresa_operadora' AND line_no = 1) USING (source_file))"""

LAYERED_BUILD_SQL = f"""
WITH {sql.operator_dimension_ctes(register=_REGISTER_LINES)}
SELECT * FROM (VALUES
  ('bronze', 'bronze_trip_ingest', (SELECT count(*) FROM trip_log)),
  ('bronze', 'bronze_operator_ingest', {_DATA_LINES.format(d='empresa_operadora')}),
  ('bronze', 'bronze_day_type_ingest', {_DATA_LINES.format(d='tipo_dia')}),
  ('bronze', 'bronze_interruption_ingest', {_DATA_LINES.format(d='codigo_interrupcao_viagem')}),
  ('silver', 'silver_trips', (SELECT count(*) FROM trip_log)),
  ('silver', 'silver_operators', {_DATA_LINES.format(d='empresa_operadora')}),
  ('silver', 'silver_day_types', {_DATA_LINES.format(d='tipo_dia')}),
  ('silver', 'silver_interruptions', {_DATA_LINES.format(d='codigo_interrupcao_viagem')}),
  ('gold', 'calendar_dimension', 14976),
  ('gold', 'operator_dimension', (SELECT count(*) FROM dim)),
  ('gold', 'trip_fact', (SELECT count(*) FROM trip_log))
) AS t(layer, table_name, row_count)
"""
