"""Operational reports over the trip fact and its dimensions.

Every report starts from the landed trips keyed exactly as the published
fact (:func:`transitstar.plans.model.keyed_trips`): ``sk_data`` from the
trip date and ``sk_empresa`` from the company dimension, -1 when unknown.
Reports aggregate the trips first (partial aggregation runs before each
shuffle) and only then join bounded lookups such as the calendar or the
company dimension, so the large side is never shuffled to meet a small one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitstar.functions.parsing import (
    clock_minutes,
    date_key,
    decimal_number,
    iso_weekday,
    key_to_date,
    lenient_int,
    month_key,
    trip_date_key,
)
from transitstar.functions.text import normalize_reason
from transitstar.operators.calendar import calendar_attributes, date_spine
from transitstar.operators.conform import computed_once
from transitstar.operators.joins import lookup_join
from transitstar.plans import jobs, model
from transitstar.plans import sql_fragments as sql
from transitstar.plans.model import RUN_INSTANT, UNKNOWN_SK
from transitstar.sources.lake import Lake
from transitstar.sources.landing import Landing

TOP_LINES = 10
TOP_DAYS = 20
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 9, 30)
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
VEHICLE_SKETCH_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _keyed(spark: SparkSession, landing_dir: str) -> tuple[Landing, DataFrame, DataFrame]:
    landing = Landing(spark, landing_dir)
    dim = model.operator_dimension(landing, RUN_INSTANT)
    return landing, dim, model.keyed_trips(landing, RUN_INSTANT, dim)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_key", month_key(F.col("sk_data")))


def trips_per_operator_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per company and calendar month on the star schema; unknown companies under -1.

    Fact rows are counted per (date key, company) first, then joined to the
    calendar and the company dimension, then summed per month.
    """
    _, dim, trips = _keyed(spark, landing_dir)
    per_day = trips.groupBy("sk_data", "sk_empresa").agg(F.count(F.lit(1)).alias("n"))
    cal = calendar_attributes(date_spine(spark)).select("sk_data", "ano", "mes")
    dated = lookup_join(per_day, cal, ["sk_data"], "left")
    per_month = dated.groupBy("ano", "mes", "sk_empresa").agg(F.sum("n").cast("bigint").alias("trips"))
    names = dim.groupBy("sk_empresa").agg(
        F.min(F.struct("codigo_empresa", "nome_empresa")).alias("_d")
    )
    named = lookup_join(per_month, names, ["sk_empresa"], "left")
    return named.select(
        "ano", "mes", "sk_empresa",
        F.col("_d.codigo_empresa").alias("codigo_empresa"),
        F.col("_d.nome_empresa").alias("nome_empresa"),
        "trips",
    )


def trips_per_day_type_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per month and integer day-type code, labelled from the day-type lookup."""
    landing = Landing(spark, landing_dir)
    silver = model.silver_trips(landing.trip_log())
    counted = silver.groupBy(
        month_key(F.col("data_viagem")).alias("month_key"),
        lenient_int(F.col("tipo_dia")).alias("codigo_tipo_dia"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    labels = (
        model.silver_day_types(landing.table("day_types"))
        .where(F.col("codigo_tipo_dia").isNotNull())
        .groupBy("codigo_tipo_dia")
        .agg(F.min("tipo_dia").alias("label"))
    )
    return lookup_join(counted, labels, ["codigo_tipo_dia"], "left").select(
        "month_key", "codigo_tipo_dia", "label", "trips"
    )


def unmatched_operator_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw company codes of trips that got the unknown key, with trip counts and date range."""
    _, _, trips = _keyed(spark, landing_dir)
    return (
        trips.where(F.col("sk_empresa") == UNKNOWN_SK)
        .groupBy("empresa_operadora")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("sk_data").alias("first_date_key"),
            F.max("sk_data").alias("last_date_key"),
        )
    )


def operator_code_form_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trip company codes that miss the dimension only by their written form (zeros, spaces, fractions).

    Works on the distinct raw codes, a small set, matched to dimension codes
    by their integer reading.
    """
    landing = Landing(spark, landing_dir)
    dim = model.operator_dimension(landing, RUN_INSTANT).select("codigo_empresa").where(
        F.col("codigo_empresa").isNotNull()
    ).distinct()
    codes = landing.trip_log().groupBy("empresa_operadora").agg(F.count(F.lit(1)).alias("trips"))
    unmatched = codes.join(
        dim, codes["empresa_operadora"] == dim["codigo_empresa"], "left_anti"
    ).withColumn("_int", lenient_int(F.col("empresa_operadora")))
    dim_int = dim.withColumn("_int", lenient_int(F.col("codigo_empresa"))).where(F.col("_int").isNotNull())
    return unmatched.where(F.col("_int").isNotNull()).join(dim_int, "_int", "inner").select(
        "empresa_operadora", "codigo_empresa", F.col("trips").cast("bigint")
    )


def _bad_passengers() -> F.Column:
    value = lenient_int(F.col("total_usuarios"))
    return F.col("total_usuarios").isNotNull() & ~F.coalesce(value >= 0, F.lit(False))


def _bad_outcome() -> F.Column:
    return F.col("ocorrencia").isNotNull() & ~F.col("ocorrencia").isin("VN", "VI")


def invalid_trip_rows_by_file(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed trip file: rows, and rows with each defect the build passes through silently."""
    _, _, trips = _keyed(spark, landing_dir)

    def count_if(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1)).cast("bigint")

    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("viagem").isNull()).alias("null_date"),
        count_if(F.col("viagem").isNotNull() & F.col("sk_data").isNull()).alias("bad_date"),
        count_if(F.col("sk_empresa") == UNKNOWN_SK).alias("unknown_company"),
        count_if(_bad_passengers()).alias("bad_passengers"),
        count_if(_bad_outcome()).alias("bad_outcome"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).cast("bigint").alias("repeated_rows"),
    )


def validation_reasons(trips: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of every entry rule a keyed trip row fails."""
    rules = [
        ("company", F.col("sk_empresa") == UNKNOWN_SK),
        ("date", F.col("sk_data").isNull()),
        ("departure", clock_minutes(F.col("saida")).isNull()),
        ("outcome", _bad_outcome()),
        ("passengers", _bad_passengers()),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return trips.withColumn("reasons", F.array_sort(F.filter(found, lambda r: r.isNotNull())))


def trip_row_validation(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Split trip rows into validated and quarantined tables; return the quarantined rows' reasons.

    Every failing row is stored with all its columns and reasons; every
    passing row goes to the validated table, with no reasons. Both tables together hold
    exactly the input rows, which are checked and written in one pass.
    """
    lake = lake or Lake.fresh(spark)
    _, _, trips = _keyed(spark, landing_dir)
    checked = validation_reasons(trips).withColumn("passed", F.size("reasons") == 0)
    quarantine = lake.name("silver", "mapa_controle_operacional_quarentena")
    lake.publish_split(checked, "passed", lake.name("silver", "mapa_controle_operacional_validado"), quarantine)
    return lake.table(quarantine).select("source_file", "line_no", "reasons")


def row_count_reconciliation(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Row counts of the landed trip log, the stored silver trips and the stored fact, with rows that lost information.

    Reads the tables of ``lake``; without one, they are built first.
    """
    if lake is None:
        lake = Lake.fresh(spark)
        jobs.trip_fact(spark, landing_dir, lake)
    trips = Landing(spark, landing_dir).trip_log()
    silver = lake.table(lake.name("silver", model.TRIP_DATASET))
    fact = lake.table(lake.name("gold", "fato_viagem"))
    per_key = fact.groupBy("sk_data").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sk_empresa") == UNKNOWN_SK, 1)).alias("unknown")
    )
    cal = calendar_attributes(date_spine(spark)).select("sk_data", F.lit(True).alias("_in_cal"))
    marked = lookup_join(per_key, cal, ["sk_data"], "left")
    fact_side = marked.agg(
        F.sum("n").alias("fact_rows"),
        F.sum("unknown").alias("fact_unknown_company"),
        F.sum(F.when(F.col("sk_data").isNull(), F.col("n"))).alias("fact_null_date"),
        F.sum(F.when(F.col("sk_data").isNotNull() & F.col("_in_cal").isNull(), F.col("n")))
        .alias("fact_date_outside_calendar"),
    )
    def metric_rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value"))
                for m in names
            ])).alias("_m")
        ).select("_m.metric", "_m.value")

    landed = metric_rows(trips.agg(F.count(F.lit(1)).alias("landed_rows")), ["landed_rows"])
    silver_rows = metric_rows(silver.agg(F.count(F.lit(1)).alias("silver_rows")), ["silver_rows"])
    fact_rows = metric_rows(fact_side, ["fact_rows", "fact_unknown_company", "fact_null_date",
                                        "fact_date_outside_calendar"])
    return landed.unionByName(silver_rows).unionByName(fact_rows)


def interruption_rate_by_operator_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of trips not run (``VN``) or interrupted (``VI``) per company and month."""
    _, _, trips = _keyed(spark, landing_dir)
    per = _month(trips).groupBy("month_key", "sk_empresa").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("ocorrencia") == "VN", 1)).alias("not_run"),
        F.count(F.when(F.col("ocorrencia") == "VI", 1)).alias("interrupted"),
    )
    return per.withColumn("rate", ((F.col("not_run") + F.col("interrupted")) / F.col("trips")).cast("double"))


def passengers_per_line_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passengers carried per raw line code and month; negative or unreadable counts are left out."""
    trips = Landing(spark, landing_dir).trip_log().withColumn("sk_data", trip_date_key(F.col("viagem")))
    p = lenient_int(F.col("total_usuarios"))
    passengers = F.when(p >= 0, p)
    return _month(trips).groupBy("month_key", "linha").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(passengers).alias("counted_trips"),
        F.sum(passengers).cast("bigint").alias("passengers"),
    )


def line_km_per_operator_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Kilometres run per company and month: line length summed over trips not marked ``VN``."""
    _, _, trips = _keyed(spark, landing_dir)
    run = trips.where(~F.coalesce(F.col("ocorrencia") == "VN", F.lit(False)))
    km = decimal_number(F.col("extensao"))
    return _month(run).groupBy("month_key", "sk_empresa").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(km).alias("km_trips"),
        F.sum(km).cast("double").alias("km_total"),
    )


def distinct_vehicles_per_operator_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips and distinct vehicles in service per company and day."""
    _, _, trips = _keyed(spark, landing_dir)
    return trips.groupBy("sk_data", "sk_empresa").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("veiculo").alias("vehicles")
    )


def top_lines_per_operator(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten busiest lines of each company by trip count (ties by line code)."""
    _, _, trips = _keyed(spark, landing_dir)
    per_line = trips.where(F.col("linha").isNotNull()).groupBy("sk_empresa", "linha").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("sk_empresa").orderBy(F.col("trips").desc(), F.col("linha").asc())
    ranked = per_line.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_LINES)
    return ranked.select("sk_empresa", F.col("rank").cast("int"), "linha", "trips")


def busiest_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty trip dates with the most trips, with their ISO weekday."""
    trips = Landing(spark, landing_dir).trip_log().select(trip_date_key(F.col("viagem")).alias("sk_data"))
    per_day = trips.where(F.col("sk_data").isNotNull()).groupBy("sk_data").agg(F.count(F.lit(1)).alias("trips"))
    top = per_day.orderBy(F.col("trips").desc(), F.col("sk_data").asc()).limit(TOP_DAYS)
    w = Window.orderBy(F.col("trips").desc(), F.col("sk_data").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "sk_data",
        iso_weekday(key_to_date(F.col("sk_data"))).alias("dia_semana"),
        "trips",
    )


def day_type_by_weekday(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekday of the trip date against the reported day-type code: trips and distinct dates."""
    trips = Landing(spark, landing_dir).trip_log().select(
        trip_date_key(F.col("viagem")).alias("sk_data"), "tipo_dia"
    )
    per = trips.where(F.col("sk_data").isNotNull()).groupBy("sk_data", "tipo_dia").agg(
        F.count(F.lit(1)).alias("n")
    )
    per = per.select(
        iso_weekday(key_to_date(F.col("sk_data"))).alias("dia_semana"),
        lenient_int(F.col("tipo_dia")).alias("codigo_tipo_dia"),
        "sk_data",
        "n",
    )
    return per.groupBy("dia_semana", "codigo_tipo_dia").agg(
        F.sum("n").cast("bigint").alias("trips"), F.countDistinct("sk_data").alias("dates")
    )


def weekday_profile_per_operator(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average trips per operating day for each company and ISO weekday."""
    _, _, trips = _keyed(spark, landing_dir)
    per_day = trips.where(F.col("sk_data").isNotNull()).groupBy("sk_empresa", "sk_data").agg(
        F.count(F.lit(1)).alias("n")
    )
    per = per_day.groupBy("sk_empresa", iso_weekday(key_to_date(F.col("sk_data"))).alias("dia_semana")).agg(
        F.sum("n").cast("bigint").alias("trips"), F.count(F.lit(1)).cast("bigint").alias("days")
    )
    return per.withColumn("avg_trips_per_day", (F.col("trips") / F.col("days")).cast("double"))


def trip_minutes(df: DataFrame) -> DataFrame:
    """Add departure and arrival minutes and the running time (arrival past midnight wraps).

    The clock texts are parsed once; the running time refers to the parsed
    columns.
    """
    parsed = computed_once(df, {"_dep": clock_minutes(F.col("saida")), "_arr": clock_minutes(F.col("chegada"))})
    diff = F.col("_arr") - F.col("_dep")
    return parsed.withColumn("_duration", F.when(diff < 0, diff + 1440).otherwise(diff))


def trip_duration_stats_per_line(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shortest, longest and mean running minutes per raw line code over validly timed trips."""
    timed = trip_minutes(Landing(spark, landing_dir).trip_log()).where(F.col("_duration").isNotNull())
    return timed.groupBy("linha").agg(
        F.count(F.lit(1)).alias("timed_trips"),
        F.min("_duration").cast("int").alias("min_minutes"),
        F.max("_duration").cast("int").alias("max_minutes"),
        F.avg("_duration").cast("double").alias("avg_minutes"),
    )


def month_over_month_trips_per_operator(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per company and month against the previous calendar month, with the percent change."""
    _, _, trips = _keyed(spark, landing_dir)
    per = _month(trips).where(F.col("month_key").isNotNull()).groupBy("sk_empresa", "month_key").agg(
        F.count(F.lit(1)).alias("trips")
    )
    last = Window.partitionBy("sk_empresa").orderBy("month_key")
    month = F.col("month_key")
    following = F.lag(month + F.when(month % 100 == 12, 89).otherwise(1)).over(last)
    compared = per.withColumn("previous_trips", F.when(following == month, F.lag("trips").over(last)))
    return compared.select(
        "sk_empresa", "month_key", "trips", "previous_trips",
        (F.lit(100.0) * (F.col("trips") - F.col("previous_trips")) / F.col("previous_trips"))
        .cast("double").alias("change_pct"),
    )


ROLLUP_LEVELS = {0: "line_month", 1: "operator_month", 3: "operator", 7: "total"}


def trip_rollup_operator_line_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trip counts rolled up from (company, line, month) to (company, month), company and total.

    The trips are counted per (company, month, line) first; the rollup then
    runs over those counts, not over every trip.
    """
    _, _, trips = _keyed(spark, landing_dir)
    base = _month(trips).groupBy("sk_empresa", "month_key", "linha").agg(F.count(F.lit(1)).alias("n"))
    rolled = base.rollup("sk_empresa", "month_key", "linha").agg(
        F.sum("n").cast("bigint").alias("trips"), F.grouping_id().alias("_gid")
    )
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "sk_empresa", "linha", "month_key", "trips")


def trips_per_hour_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips by departure hour, weekdays against weekends, averaged over the dated days of each kind."""
    trips = Landing(spark, landing_dir).trip_log().select(
        trip_date_key(F.col("viagem")).alias("sk_data"), clock_minutes(F.col("saida")).alias("_dep")
    ).where(F.col("sk_data").isNotNull())
    per = trips.groupBy("sk_data", (F.col("_dep") / 60).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    weekend = iso_weekday(key_to_date(F.col("sk_data"))) >= 6
    # A few rows a day are left here, so each kind's days fit one window.
    days = F.size(F.collect_set("sk_data").over(Window.partitionBy("fim_de_semana"))).cast("bigint")
    per = per.withColumn("fim_de_semana", weekend).withColumn("days", days)
    by_hour = per.where(F.col("hour").isNotNull()).groupBy("hour", "fim_de_semana", "days").agg(
        F.sum("n").cast("bigint").alias("trips")
    )
    return by_hour.select(
        "hour", "fim_de_semana", "trips", "days", (F.col("trips") / F.col("days")).cast("double").alias("avg_trips_per_day")
    )


def unrealized_trips_by_line_reason(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips not run (``VN``) per raw line and folded reason text."""
    trips = Landing(spark, landing_dir).trip_log().where(F.col("ocorrencia") == "VN")
    return trips.groupBy("linha", normalize_reason(F.col("justificativa")).alias("reason")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def missing_operator_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days of 2025-01-01..2025-09-30 on which a known company reported no trips.

    One aggregate gathers each company's days within the period, a bounded set;
    the other days of the period are its missing ones.
    """
    _, _, trips = _keyed(spark, landing_dir)
    known = trips.where(F.col("sk_empresa") != UNKNOWN_SK)
    first, last = date_key(F.lit(PERIOD_START)), date_key(F.lit(PERIOD_END))
    seen = known.groupBy("sk_empresa").agg(
        F.collect_set(F.when(F.col("sk_data").between(first, last), F.col("sk_data"))).alias("_seen")
    )
    period = F.transform(F.sequence(F.lit(PERIOD_START), F.lit(PERIOD_END)), date_key)
    return seen.select("sk_empresa", F.explode(F.array_except(period, "_seen")).alias("sk_data"))


def approx_distinct_vehicles_per_operator_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct vehicles per company and month estimated with a HyperLogLog++ sketch (1% RSD)."""
    _, _, trips = _keyed(spark, landing_dir)
    return _month(trips).groupBy("month_key", "sk_empresa").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("veiculo", VEHICLE_SKETCH_RSD).cast("double").alias("vehicles_estimate"),
    )


def approx_passenger_percentiles_per_line(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of passengers per trip for each line, from a quantile sketch."""
    trips = Landing(spark, landing_dir).trip_log()
    p = lenient_int(F.col("total_usuarios"))
    counted = trips.select("linha", F.when(p >= 0, p).alias("_p")).where(F.col("_p").isNotNull())
    per = counted.groupBy("linha").agg(
        F.count(F.lit(1)).alias("counted_trips"),
        F.percentile_approx("_p", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return per.select(
        "linha", "counted_trips",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def deleted_operator_trip_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Companies the dimension merge deletes, and the trips that fall to the unknown key because of it."""
    landing = Landing(spark, landing_dir)
    prior = landing.table("operator_dim_prior")
    source = model.operator_source(model.silver_operators(model.latest_operator_rows(landing)))
    matched = source.select(F.col("codigo_empresa").alias("_code")).where(F.col("_code").isNotNull())
    candidates = prior.join(matched, prior["codigo_empresa"] == matched["_code"], "left_anti")
    deleted = candidates.where(F.coalesce(F.col("sk_empresa") != UNKNOWN_SK, F.lit(False)))
    counts = landing.trip_log().groupBy(F.col("empresa_operadora").alias("_code")).agg(
        F.count(F.lit(1)).alias("_trips")
    )
    joined = deleted.join(counts, deleted["codigo_empresa"] == counts["_code"], "left")
    return joined.select(
        "codigo_empresa", "nome_empresa", F.col("sk_empresa").alias("sk_before"),
        F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint").alias("trips"),
    )


# Reference SQL (DuckDB, landed tables as views) for the reports above.
_KT = sql.keyed_trips_ctes()
_MONTH = "CAST(sk_data // 100 AS INTEGER)"
_PASSENGERS = f"(CASE WHEN {sql.lenient_int('total_usuarios')} >= 0 THEN {sql.lenient_int('total_usuarios')} END)"
_DEP = sql.clock_minutes("saida")
_ARR = sql.clock_minutes("chegada")
_DURATION = f"(CASE WHEN {_ARR} - {_DEP} < 0 THEN {_ARR} - {_DEP} + 1440 ELSE {_ARR} - {_DEP} END)"
_DOW = sql.iso_weekday(sql.key_date("sk_data"))

TRIPS_PER_OPERATOR_MONTH_SQL = f"""
WITH {_KT},
cal AS (SELECT {sql.date_key('CAST(x AS DATE)')} AS sk_data, CAST(year(x) AS INTEGER) AS ano, CAST(month(x) AS INTEGER) AS mes
        FROM generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY) g(x)),
names AS (SELECT sk_empresa, min((codigo_empresa, nome_empresa)) AS d FROM dim GROUP BY sk_empresa)
SELECT cal.ano, cal.mes, kt.sk_empresa, names.d[1] AS codigo_empresa, names.d[2] AS nome_empresa, count(*) AS trips
FROM kt LEFT JOIN cal ON kt.sk_data = cal.sk_data LEFT JOIN names ON kt.sk_empresa = names.sk_empresa
GROUP BY ALL
"""

TRIPS_PER_DAY_TYPE_MONTH_SQL = f"""
WITH labels AS (SELECT {sql.lenient_int('tipo_de_dia')} AS code, min(descricao) AS label FROM day_types
                WHERE {sql.lenient_int('tipo_de_dia')} IS NOT NULL GROUP BY 1)
SELECT CAST({sql.trip_date_key('viagem')} // 100 AS INTEGER) AS month_key,
       {sql.lenient_int('tipo_dia')} AS codigo_tipo_dia, labels.label, count(*) AS trips
FROM trip_log LEFT JOIN labels ON {sql.lenient_int('tipo_dia')} = labels.code GROUP BY ALL
"""

UNMATCHED_OPERATOR_CODES_SQL = f"""
WITH {_KT}
SELECT empresa_operadora, count(*) AS trips, min(sk_data) AS first_date_key, max(sk_data) AS last_date_key
FROM kt WHERE sk_empresa = -1 GROUP BY empresa_operadora
"""

OPERATOR_CODE_FORM_MISMATCH_SQL = f"""
WITH {_KT},
codes AS (SELECT empresa_operadora, count(*) AS trips FROM trip_log GROUP BY empresa_operadora),
dcodes AS (SELECT DISTINCT codigo_empresa FROM dim WHERE codigo_empresa IS NOT NULL)
SELECT c.empresa_operadora, d.codigo_empresa, c.trips FROM codes c JOIN dcodes d
  ON {sql.lenient_int('c.empresa_operadora')} = {sql.lenient_int('d.codigo_empresa')}
WHERE c.empresa_operadora IS NULL OR c.empresa_operadora NOT IN (SELECT codigo_empresa FROM dcodes)
"""

_BAD_PASSENGERS = f"(total_usuarios IS NOT NULL AND NOT COALESCE({sql.lenient_int('total_usuarios')} >= 0, FALSE))"
_BAD_OUTCOME = "(ocorrencia IS NOT NULL AND ocorrencia NOT IN ('VN', 'VI'))"

INVALID_TRIP_ROWS_BY_FILE_SQL = f"""
WITH {_KT}
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE viagem IS NULL) AS null_date,
       count(*) FILTER (WHERE viagem IS NOT NULL AND sk_data IS NULL) AS bad_date,
       count(*) FILTER (WHERE sk_empresa = -1) AS unknown_company,
       count(*) FILTER (WHERE {_BAD_PASSENGERS}) AS bad_passengers,
       count(*) FILTER (WHERE {_BAD_OUTCOME}) AS bad_outcome,
       count(*) - count(DISTINCT line_no) AS repeated_rows
FROM kt GROUP BY source_file
"""

TRIP_ROW_VALIDATION_SQL = f"""
WITH {_KT},
r AS (SELECT source_file, line_no, list_filter([
        CASE WHEN sk_empresa = -1 THEN 'company' END, CASE WHEN sk_data IS NULL THEN 'date' END,
        CASE WHEN {_DEP} IS NULL THEN 'departure' END, CASE WHEN {_BAD_OUTCOME} THEN 'outcome' END,
        CASE WHEN {_BAD_PASSENGERS} THEN 'passengers' END], lambda x: x IS NOT NULL) AS reasons FROM kt)
SELECT source_file, line_no, reasons FROM r WHERE len(reasons) > 0
"""

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH {_KT}
SELECT 'landed_rows' AS metric, (SELECT count(*) FROM trip_log) AS value
UNION ALL SELECT 'silver_rows', (SELECT count(*) FROM trip_log)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM kt)
UNION ALL SELECT 'fact_unknown_company', (SELECT count(*) FROM kt WHERE sk_empresa = -1)
UNION ALL SELECT 'fact_null_date', (SELECT count(*) FROM kt WHERE sk_data IS NULL)
UNION ALL SELECT 'fact_date_outside_calendar',
  (SELECT count(*) FROM kt WHERE sk_data IS NOT NULL AND (sk_data < 20000101 OR sk_data > 20401231))
"""

INTERRUPTION_RATE_BY_OPERATOR_MONTH_SQL = f"""
WITH {_KT}
SELECT {_MONTH} AS month_key, sk_empresa, count(*) AS trips,
       count(*) FILTER (WHERE ocorrencia = 'VN') AS not_run, count(*) FILTER (WHERE ocorrencia = 'VI') AS interrupted,
       CAST((count(*) FILTER (WHERE ocorrencia = 'VN') + count(*) FILTER (WHERE ocorrencia = 'VI')) AS DOUBLE)
         / count(*) AS rate
FROM kt GROUP BY ALL
"""

PASSENGERS_PER_LINE_MONTH_SQL = f"""
SELECT CAST({sql.trip_date_key('viagem')} // 100 AS INTEGER) AS month_key, linha, count(*) AS trips,
       count({_PASSENGERS}) AS counted_trips, CAST(sum({_PASSENGERS}) AS BIGINT) AS passengers
FROM trip_log GROUP BY ALL
"""

LINE_KM_PER_OPERATOR_MONTH_SQL = f"""
WITH {_KT}, k AS (SELECT *, CASE WHEN regexp_matches(extensao, '^\\d+([,.]\\d+)?$')
                  THEN TRY_CAST(replace(extensao, ',', '.') AS DOUBLE) END AS km FROM kt
                  WHERE ocorrencia IS NULL OR ocorrencia <> 'VN')
SELECT {_MONTH} AS month_key, sk_empresa, count(*) AS trips, count(km) AS km_trips, sum(km) AS km_total
FROM k GROUP BY ALL
"""

DISTINCT_VEHICLES_PER_OPERATOR_DAY_SQL = f"""
WITH {_KT}
SELECT sk_data, sk_empresa, count(*) AS trips, count(DISTINCT veiculo) AS vehicles FROM kt GROUP BY ALL
"""

TOP_LINES_PER_OPERATOR_SQL = f"""
WITH {_KT}, p AS (SELECT sk_empresa, linha, count(*) AS trips FROM kt WHERE linha IS NOT NULL GROUP BY ALL)
SELECT sk_empresa, CAST(rank AS INTEGER) AS rank, linha, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY sk_empresa ORDER BY trips DESC, linha) AS rank FROM p)
WHERE rank <= 10
"""

BUSIEST_DAYS_SQL = f"""
WITH d AS (SELECT {sql.trip_date_key('viagem')} AS sk_data FROM trip_log),
p AS (SELECT sk_data, count(*) AS trips FROM d WHERE sk_data IS NOT NULL GROUP BY sk_data)
SELECT CAST(rank AS INTEGER) AS rank, sk_data, {_DOW} AS dia_semana, trips FROM (
  SELECT *, row_number() OVER (ORDER BY trips DESC, sk_data) AS rank FROM p) WHERE rank <= 20
"""

DAY_TYPE_BY_WEEKDAY_SQL = f"""
WITH d AS (SELECT {sql.trip_date_key('viagem')} AS sk_data, tipo_dia FROM trip_log)
SELECT {_DOW} AS dia_semana, {sql.lenient_int('tipo_dia')} AS codigo_tipo_dia, count(*) AS trips,
       count(DISTINCT sk_data) AS dates
FROM d WHERE sk_data IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE_PER_OPERATOR_SQL = f"""
WITH {_KT}
SELECT sk_empresa, {_DOW} AS dia_semana, count(*) AS trips, count(DISTINCT sk_data) AS days,
       count(*) / count(DISTINCT sk_data) AS avg_trips_per_day
FROM kt WHERE sk_data IS NOT NULL GROUP BY ALL
"""

TRIP_DURATION_STATS_PER_LINE_SQL = f"""
WITH t AS (SELECT linha, {_DURATION} AS d FROM trip_log)
SELECT linha, count(*) AS timed_trips, CAST(min(d) AS INTEGER) AS min_minutes, CAST(max(d) AS INTEGER) AS max_minutes,
       avg(d) AS avg_minutes
FROM t WHERE d IS NOT NULL GROUP BY linha
"""

MONTH_OVER_MONTH_TRIPS_PER_OPERATOR_SQL = f"""
WITH {_KT}, p AS (SELECT sk_empresa, {_MONTH} AS month_key, count(*) AS trips FROM kt
                  WHERE sk_data IS NOT NULL GROUP BY ALL)
SELECT a.sk_empresa, a.month_key, a.trips, b.trips AS previous_trips,
       100.0 * (a.trips - b.trips) / b.trips AS change_pct
FROM p a LEFT JOIN p b ON a.sk_empresa = b.sk_empresa
  AND b.month_key = CASE WHEN a.month_key % 100 = 1 THEN a.month_key - 89 ELSE a.month_key - 1 END
"""

TRIP_ROLLUP_OPERATOR_LINE_MONTH_SQL = f"""
WITH {_KT}
SELECT CASE grouping(sk_empresa, month_key, linha) WHEN 0 THEN 'line_month' WHEN 1 THEN 'operator_month'
         WHEN 3 THEN 'operator' ELSE 'total' END AS level,
       sk_empresa, linha, month_key, count(*) AS trips
FROM (SELECT sk_empresa, linha, {_MONTH} AS month_key FROM kt) GROUP BY ROLLUP (sk_empresa, month_key, linha)
"""

TRIPS_PER_HOUR_PROFILE_SQL = f"""
WITH d AS (SELECT {sql.trip_date_key('viagem')} AS sk_data, {_DEP} AS dep FROM trip_log),
dd AS (SELECT *, {_DOW} >= 6 AS fim_de_semana FROM d WHERE sk_data IS NOT NULL),
days AS (SELECT fim_de_semana, count(DISTINCT sk_data) AS days FROM dd GROUP BY 1)
SELECT h.hour, h.fim_de_semana, h.trips, days.days, h.trips / days.days AS avg_trips_per_day
FROM (SELECT CAST(dep // 60 AS INTEGER) AS hour, fim_de_semana, count(*) AS trips FROM dd
      WHERE dep IS NOT NULL GROUP BY 1, 2) h JOIN days USING (fim_de_semana)
"""

UNREALIZED_TRIPS_BY_LINE_REASON_SQL = """
SELECT linha, lower(regexp_replace(regexp_replace(justificativa, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS reason,
       count(*) AS trips
FROM trip_log WHERE ocorrencia = 'VN' GROUP BY ALL
"""

MISSING_OPERATOR_DAYS_SQL = f"""
WITH {_KT},
companies AS (SELECT DISTINCT sk_empresa FROM kt WHERE sk_empresa <> -1),
days AS (SELECT {sql.date_key('CAST(x AS DATE)')} AS sk_data
         FROM generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY) g(x))
SELECT c.sk_empresa, d.sk_data FROM companies c, days d
WHERE NOT EXISTS (SELECT 1 FROM kt WHERE kt.sk_empresa = c.sk_empresa AND kt.sk_data = d.sk_data)
"""

DELETED_OPERATOR_TRIP_IMPACT_SQL = f"""
WITH {sql.operator_dimension_ctes()},
counts AS (SELECT empresa_operadora, count(*) AS n FROM trip_log GROUP BY 1)
SELECT p.codigo_empresa, p.nome_empresa, p.sk_empresa AS sk_before, COALESCE(c.n, 0) AS trips
FROM operator_dim_prior p LEFT JOIN counts c ON p.codigo_empresa = c.empresa_operadora
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.codigo_empresa = p.codigo_empresa)
  AND COALESCE(p.sk_empresa <> -1, FALSE)
"""
