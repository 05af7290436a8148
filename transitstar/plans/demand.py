"""Service and demand over time: days with unusually few trips, and passengers to expect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.parsing import date_key, key_to_date, lenient_int, trip_date
from transitstar.operators.conform import computed_once
from transitstar.operators.series import filled_days, usual_for_weekday, weekday_forecast
from transitstar.plans import model
from transitstar.plans import sql_fragments as sql
from transitstar.plans.model import UNKNOWN_SK
from transitstar.plans.reports import PERIOD_END, PERIOD_START
from transitstar.sources.landing import Landing

# A day with less than this share of its usual trips stands out.
DROP_SHARE = 0.5
# More passengers than fit into a bus and all its changes of passengers are misreadings.
MOST_PASSENGERS = 300
FORECAST_FROM, FORECAST_DAYS = date(2025, 9, 1), 30


def operator_service_drops(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days on which a known company has less than half of the trips it usually has on that weekday.

    Strikes and partly lost files show up here. Usual is the median of the same weekday in the eight weeks before. Days
    without trips count as 0. The first weeks of the period have too little before them and aren't judged.
    """
    trips = model.keyed_trips(Landing(spark, landing_dir)).where(F.col("sk_data").isNotNull() & (F.col("sk_empresa") != UNKNOWN_SK))
    lines = trips.select("sk_empresa", "sk_data", "source_file", "line_no").distinct()
    daily = lines.groupBy("sk_empresa", "sk_data").agg(F.count(F.lit(1)).alias("trips")).withColumn("day", key_to_date("sk_data"))
    filled = filled_days(daily, ["sk_empresa"], "day", "trips", PERIOD_START, PERIOD_END)
    judged = usual_for_weekday(filled, ["sk_empresa"], "day", "trips")
    return judged.where(F.col("trips") < DROP_SHARE * F.col("usual")).select(
        "sk_empresa", date_key("day").alias("sk_data"), "trips", F.col("usual").alias("usual_trips")
    )


def passengers_per_line_day(trips: DataFrame) -> DataFrame:
    """``linha``, ``day`` and ``passengers``. Lines read twice count once; unreadable and impossible counts as 0."""
    parsed = computed_once(trips, {"day": trip_date("viagem"), "n": lenient_int("total_usuarios")})
    rows = parsed.where("linha is not null and day is not null").select("source_file", "line_no", "linha", "day", "n")
    likely = F.when(F.col("n").between(0, MOST_PASSENGERS), F.col("n")).otherwise(0)
    return rows.distinct().groupBy("linha", "day").agg(F.sum(likely).alias("passengers"))


def passenger_demand_forecast(
    spark: SparkSession, landing_dir: str, first: date = FORECAST_FROM, days: int = FORECAST_DAYS
) -> DataFrame:
    """Daily passengers to expect on each line from ``first`` on, learned from the trips before that day."""
    daily = passengers_per_line_day(Landing(spark, landing_dir).trip_log())
    expected = weekday_forecast(daily, "linha", "day", "passengers", PERIOD_START, first, days)
    return expected.select("linha", date_key("day").alias("sk_data"), F.col("forecast").alias("passengers"))


# Reference SQL (DuckDB, landed tables as views).
OPERATOR_SERVICE_DROPS_SQL = f"""
WITH {sql.keyed_trips_ctes()},
n AS (SELECT sk_empresa, {sql.key_date('sk_data')} AS day, count(DISTINCT (source_file, line_no)) AS trips
      FROM kt WHERE sk_empresa <> -1 AND sk_data BETWEEN 20250101 AND 20250930 GROUP BY ALL),
g AS (SELECT c.sk_empresa, CAST(d.day AS DATE) AS day, COALESCE(n.trips, 0) AS trips
      FROM (SELECT DISTINCT sk_empresa FROM n) c
      CROSS JOIN generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY) d(day) LEFT JOIN n USING (sk_empresa, day)),
u AS (SELECT a.sk_empresa, a.day, a.trips, median(b.trips) AS usual FROM g a JOIN g b ON a.sk_empresa = b.sk_empresa
       AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL HAVING count(*) >= 4)
SELECT sk_empresa, {sql.date_key('day')} AS sk_data, trips, CAST(usual AS DOUBLE) AS usual_trips FROM u WHERE trips < usual / 2
"""
