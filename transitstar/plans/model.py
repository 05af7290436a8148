"""The bus-trip star schema as DataFrame builders.

These functions derive each silver and gold table from landed rows without
writing anything. The table jobs in :mod:`transitstar.plans.build` publish
them, and the reports reuse them, so every report sees the same keys the
published fact carries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitstar.functions.keys import instant, surrogate_key, trip_outcome
from transitstar.functions.parsing import lenient_int, trip_date_key
from transitstar.operators.conform import computed_once, conform
from transitstar.operators.dimensions import ensure_member, lookup_key, merge
from transitstar.sources.landing import Landing
from transitstar.sources.snapshots import latest_run_id

# Build instant of the packaged jobs; every job also takes ``at=``.
RUN_INSTANT = datetime(2025, 10, 16, 3, 0, 0, tzinfo=timezone.utc)

OPERATOR_DATASET = "empresa_operadora"
TRIP_DATASET = "mapa_controle_operacional"
DAY_TYPE_DATASET = "tipo_dia"
INTERRUPTION_DATASET = "codigo_interrupcao_viagem"

# The unknown member of the company dimension.
UNKNOWN_OPERATOR = {
    "sk_empresa": -1,
    "codigo_empresa": "UNKNOWN",
    "nome_empresa": "Empresa Desconhecida",
}
UNKNOWN_SK = -1


# -- silver ------------------------------------------------------------------
def silver_trips(trips: DataFrame) -> DataFrame:
    """Typed trip rows: date key, line, company code and day-type code (raw text)."""
    return conform(trips, {
        "data_viagem": trip_date_key(F.col("viagem")),
        "numero_linha": F.col("linha"),
        "codigo_empresa": F.col("empresa_operadora"),
        "tipo_dia": F.col("tipo_dia"),
    })


def latest_operator_rows(landing: Landing) -> DataFrame:
    """Company-register rows of the newest complete valid run; raises if none."""
    run_id = latest_run_id(landing.table("run_folders"), OPERATOR_DATASET)
    return landing.table("operator_snapshots").where(F.col("run_id") == run_id)


def silver_operators(register: DataFrame) -> DataFrame:
    """Typed company rows: integer code (lenient) and the raw name."""
    return conform(register, {
        "codigo_empresa": lenient_int(F.col("tipo_de_dia")),
        "nome_empresa": F.col("descricao").cast("string"),
    })


def silver_day_types(day_types: DataFrame) -> DataFrame:
    """Typed day-type lookup: integer code and label."""
    return conform(day_types, {
        "codigo_tipo_dia": lenient_int(F.col("tipo_de_dia")),
        "tipo_dia": F.col("descricao").cast("string"),
    })


def silver_interruptions(codes: DataFrame) -> DataFrame:
    """Typed interruption lookup: integer event code, decoded outcome, description."""
    return conform(codes, {
        "codigo_evento": lenient_int(F.col("codigo_evento")),
        "realizacao_viagem": trip_outcome(F.col("codigo_viagem")),
        "descricao": F.col("descricao").cast("string"),
    })


# -- gold --------------------------------------------------------------------
def operator_source(operators: DataFrame) -> DataFrame:
    """Merge source of the company dimension: one row per code with its hashed key.

    The integer code goes back to text (NULL stays NULL); one row per code,
    NULL being one code, keeping the smallest non-NULL name.
    """
    code = F.col("codigo_empresa").cast("string")
    per_code = operators.groupBy(code.alias("codigo_empresa")).agg(
        F.min("nome_empresa").alias("nome_empresa")
    )
    return per_code.select(
        surrogate_key("codigo_empresa").alias("sk_empresa"), "codigo_empresa", "nome_empresa"
    )


def merge_operators(prior: DataFrame, source: DataFrame, at: datetime, sync: bool = True,
                    validate_source: bool = False) -> DataFrame:
    """Company dimension after merging ``source`` into ``prior``.

    With ``sync`` the merge deletes prior rows missing from the source unless
    their key is -1 or NULL, then makes the unknown member present; without
    it the merge is an upsert that deletes nothing and updates every prior row of a code. A source built by
    :func:`operator_source` has one row per code already, so the merge's
    duplicate-key check is skipped unless ``validate_source`` asks for it.
    """
    dim = prior.select("sk_empresa", "codigo_empresa", "nome_empresa", "_data_processamento")
    merged = merge(
        dim,
        source,
        on=["codigo_empresa"],
        update=["sk_empresa", "nome_empresa"],
        stamp_col="_data_processamento",
        at=at,
        delete_missing=(F.col("sk_empresa") != UNKNOWN_SK) if sync else None,
        validate_source=validate_source,
        collapse_repeated=sync,
    )
    if not sync:
        return merged
    return ensure_member(merged, UNKNOWN_OPERATOR, "sk_empresa", "_data_processamento", at)


def operator_dimension(landing: Landing, at: datetime = RUN_INSTANT, sync: bool = True) -> DataFrame:
    """The company dimension this build produces from the landed register and prior dimension."""
    source = operator_source(silver_operators(latest_operator_rows(landing)))
    return merge_operators(landing.table("operator_dim_prior"), source, at, sync)


def trip_fact(trips_silver: DataFrame, dim: DataFrame, at: datetime = RUN_INSTANT) -> DataFrame:
    """Fact rows: date key, company surrogate key (-1 when unknown), line code, stamp."""
    keyed = lookup_key(trips_silver, dim, "codigo_empresa", "codigo_empresa", "sk_empresa")
    return keyed.select(
        F.col("data_viagem").alias("sk_data"),
        "sk_empresa",
        F.col("numero_linha").alias("codigo_linha"),
        instant(at).alias("_data_processamento"),
    )


def keyed_trips(landing: Landing, at: datetime = RUN_INSTANT, dim: DataFrame | None = None) -> DataFrame:
    """Landed trip rows with the fact's ``sk_data`` and ``sk_empresa`` added.

    The company key is looked up on the exact raw code, as the fact does.
    """
    dim = operator_dimension(landing, at) if dim is None else dim
    trips = computed_once(landing.trip_log(), {"sk_data": trip_date_key("viagem")})
    return lookup_key(trips, dim, "empresa_operadora", "codigo_empresa", "sk_empresa")
