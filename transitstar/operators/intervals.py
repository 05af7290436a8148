"""Half-open whole-number intervals ``[start, end)``: merging them and counting how many overlap."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_intervals(df: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """The union of each key's intervals, as intervals that neither overlap nor touch.

    Empty intervals and those without a start or an end are left out. Only the longest interval of each start is sorted, so a
    key with many repeated intervals costs no more than one with each start once.
    """
    longest = df.where(F.col(start) < F.col(end)).groupBy(*keys, start).agg(F.max(end).alias(end))
    ordered = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col(start) > reached)).cast("int")
    runs = longest.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(ordered))
    return runs.groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def peak_overlap(df: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """``keys``, ``peak`` (the most intervals that hold one point) and ``peak_at`` (the first such point).

    A sweep over the points at which the number changes. Starts and ends are added up for each point before
    they are sorted, so a key has at most as many rows as it has different points.
    """
    steps = df.where(F.col(start) < F.col(end)).select(
        *keys, F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                                 F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("_e")
    )
    changes = steps.groupBy(*keys, F.col("_e.at").alias("_at")).agg(F.sum("_e.step").alias("_step"))
    active = changes.withColumn("_active", F.sum("_step").over(Window.partitionBy(*keys).orderBy("_at")))
    best = active.groupBy(*keys).agg(F.max(F.struct("_active", (-F.col("_at")).alias("_first"))).alias("_best"))
    return best.select(*keys, F.col("_best._active").alias("peak"), (-F.col("_best._first")).alias("peak_at"))
