"""The generated calendar dimension."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.keys import instant
from transitstar.functions.parsing import date_key, iso_weekday

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2040, 12, 31)


def date_spine(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END,
               col: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated from ``spark.range``, so the rows are made in parallel slices
    rather than one exploded array.
    """
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(col)
    )


def calendar_attributes(df: DataFrame, date_col: str = "data") -> DataFrame:
    """Calendar columns of a date: key, year, month, day, ISO week and weekday,
    weekend flag, quarter, days in the month and the ``MM/yyyy`` label."""
    d = F.col(date_col)
    return df.select(
        date_key(d).alias("sk_data"),
        d.alias("data"),
        F.year(d).alias("ano"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.weekofyear(d).alias("semana_ano"),
        iso_weekday(d).alias("dia_semana"),
        (iso_weekday(d) >= 6).alias("fim_de_semana"),
        F.quarter(d).alias("trimestre"),
        F.dayofmonth(F.last_day(d)).alias("ultimo_dia_mes"),
        F.date_format(d, "MM/yyyy").alias("mes_ano"),
    )


def calendar_dimension(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END,
                       at: datetime | None = None) -> DataFrame:
    """The calendar dimension table: :func:`calendar_attributes` of every day, stamped."""
    cal = calendar_attributes(date_spine(spark, start, end))
    return cal.withColumn("_data_processamento", instant(at))
