"""Daily series: filling their gaps, comparing a day with the same weekday before, and forecasting."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitstar.operators.calendar import date_spine


def filled_days(daily: DataFrame, keys: Sequence[str], day: str, value: str, start: date, end: date) -> DataFrame:
    """One row for each key and day from ``start`` to ``end``, with 0 where ``daily`` has none.

    ``daily`` has at most one row for each key and day. Its keys are those with a day in the period.
    """
    inside = daily.where(F.col(day).between(F.lit(start), F.lit(end)))
    # A key has at most one entry for each day of the period, and daily is read once.
    known = inside.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(day, value))).alias("_known"))
    every = known.select(*keys, "_known", F.explode(F.sequence(F.lit(start), F.lit(end))).alias(day))
    return every.select(*keys, day, F.coalesce(F.try_element_at("_known", F.col(day)), F.lit(0)).alias(value))


def median(values: Column) -> Column:
    """The median of an array of numbers, the mean of the two middle ones if their number is even."""
    ordered, count = F.sort_array(values), F.size(values)
    low, high = F.floor((count + 1) / 2).cast("int"), (F.floor(count / 2) + 1).cast("int")
    return (F.try_element_at(ordered, low) + F.try_element_at(ordered, high)) / F.lit(2.0)


def usual_for_weekday(filled: DataFrame, keys: Sequence[str], day: str, value: str, weeks: int = 8, least: int = 4) -> DataFrame:
    """Add ``usual``: the median of ``value`` on the same weekday in the ``weeks`` weeks before.

    ``filled`` has every day of a key's period, as from :func:`filled_days`. Days with fewer than ``least`` such days before
    them get null.
    """
    same = Window.partitionBy(*keys, "_weekday").orderBy(day).rowsBetween(-weeks, -1)
    before = filled.withColumn("_weekday", F.weekday(day)).withColumn("_before", F.collect_list(value).over(same))
    usual = F.when(F.size("_before") >= least, median(F.col("_before")))
    return before.withColumn("usual", usual).drop("_before", "_weekday")


def weekday_forecast(
    daily: DataFrame, key: str, day: str, value: str, start: date, first: date, days: int,
    half_life: int = 84, shared: float = 4.0, shortest: int = 56,
) -> DataFrame:
    """Forecast ``value`` of each key for ``days`` days from ``first`` on: ``key``, ``day``, ``forecast``.

    Learns from the rows of ``daily`` from ``start`` to the day before ``first`` only; days without a row count as 0. Each key gets a mean for
    each weekday, in which a day counts half as much as one ``half_life`` days later. Short histories
    are noisy, so the mean is drawn towards the key's overall level times the weekday pattern of all keys together, as
    if that had been seen on ``shared`` days more. A key's history begins with its first row, but spans
    ``shortest`` days at least, so that a few late rows don't pass for a busy start.
    """
    last = first - timedelta(days=1)

    def halved(age: Column) -> Column:
        return F.pow(F.lit(0.5), age / F.lit(float(half_life)))

    learned = daily.where(F.col(day).between(F.lit(start), F.lit(last)) & F.col(key).isNotNull())
    worth = F.col(value) * halved(F.datediff(F.lit(last), day))
    # One row for each key, with a sum for each weekday: all that follows reads the history once.
    by_weekday = [F.coalesce(F.sum(F.when(F.weekday(day) == d, worth)), F.lit(0.0)) for d in range(7)]
    latest_start = F.lit(max(start, first - timedelta(days=shortest)))
    levels = learned.groupBy(key).agg(F.array(*by_weekday).alias("_sums"), F.least(F.min(day), latest_start).alias("_from"))
    grid = levels.select(key, "_from", F.posexplode("_sums").alias("_weekday", "_sum"))

    # All days of one weekday in a history weigh as much as a geometric series, from the newest backwards.
    newest = F.pmod(F.lit(last.weekday()) - F.col("_weekday"), F.lit(7))
    count = F.floor((F.datediff(F.lit(last), "_from") - newest) / 7) + 1
    weight = halved(newest) * (1 - halved(7 * count)) / (1 - halved(F.lit(7)))
    grid = grid.withColumn("_weight", weight)

    pattern = grid.groupBy("_weekday").agg((F.sum("_sum") / F.sum("_weight")).alias("_mean"))
    overall = F.avg("_mean").over(Window.partitionBy(F.lit(0)))
    pattern = pattern.select("_weekday", F.coalesce(F.try_divide("_mean", overall), F.lit(1.0)).alias("_factor"))
    spans = grid.groupBy(key).agg(
        (F.sum("_sum") / F.sum("_weight")).alias("_level"), F.collect_list(F.struct("_weekday", "_sum", "_weight")).alias("_days")
    )
    expected = F.col("_level") * F.col("_factor")
    mean = (F.col("_sum") + F.lit(shared) * expected) / (F.col("_weight") + F.lit(shared))
    fitted = spans.select(key, "_level", F.inline("_days")).join(pattern, "_weekday").select(key, "_weekday", mean.alias("forecast"))
    future = date_spine(daily.sparkSession, first, first + timedelta(days=days - 1), day).withColumn("_weekday", F.weekday(day))
    return fitted.join(future, "_weekday").select(key, day, "forecast")
