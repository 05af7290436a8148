"""Data-quality checks over published tables."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored

DUPLICATE_REPORT_LIMIT = 50


def uniqueness(df: DataFrame, keys: Sequence[str], **labels: str) -> DataFrame:
    """One row: ``total`` rows, ``distinct_values`` key tuples and ``passed``.

    NULL is a key value like any other (two NULL keys are a repeat). An empty
    table passes with 0 and 0. Both counts come from one grouped count.
    ``labels`` become leading string columns (for example ``table_name``).
    """
    counted = df.groupBy(*keys).count()
    summary = counted.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
    )
    return summary.select(
        *[F.lit(v).alias(k) for k, v in labels.items()],
        "total",
        "distinct_values",
        (F.col("total") == F.col("distinct_values")).alias("passed"),
    )


def duplicates(df: DataFrame, keys: Sequence[str], limit: int = DUPLICATE_REPORT_LIMIT,
               count_col: str = "occurrences") -> DataFrame:
    """Keys seen more than once, most repeated first, then by key; at most ``limit``.

    The top-k is taken without a full sort (``TakeOrderedAndProject``).
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return counted.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(limit)


def split_repeated(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose 64-bit ``key`` occurs once, and all other rows.

    Only the keys are shuffled to find the repeated ones. Those are stored, so Spark knows their size when it plans what
    follows: few of them are broadcast, and the rows stay where they are. With a hash as key, a few rows that
    share it by chance are among the others too.
    """
    keyed = df.withColumn("_key", key)
    counted = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    repeated = stored(counted.where("_n > 1").select("_key"), "repeated-keys")
    return keyed.join(repeated, "_key", "left_anti").drop("_key"), keyed.join(repeated, "_key", "left_semi").drop("_key")


class CheckFailed(AssertionError):
    """A data-quality check did not pass."""


def run_checks(checks: Iterable[tuple[DataFrame, Sequence[str], dict]]) -> DataFrame:
    """Run uniqueness checks and raise :class:`CheckFailed` when any fails.

    Each check is ``(table, keys, labels)``. The result has one row per check.
    On failure the message lists up to 50 repeated keys of each failing check,
    most frequent first.
    """
    checks = list(checks)
    results = [uniqueness(df, keys, **labels) for df, keys, labels in checks]
    report = results[0]
    for r in results[1:]:
        report = report.unionByName(r)
    rows = report.collect()
    failed = []
    for (df, keys, labels), row in zip(checks, rows):
        if not row["passed"]:
            top = [r.asDict() for r in duplicates(df, keys).collect()]
            failed.append(f"{labels} total={row['total']} distinct={row['distinct_values']} repeated={top}")
    if failed:
        raise CheckFailed("uniqueness check failed: " + "; ".join(failed))
    return report
