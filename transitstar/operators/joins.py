"""Join strategies for large fact tables against bounded lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left", salt_buckets: int | None = None
) -> DataFrame:
    """Join a large table to a lookup that is unique on ``on``.

    Spark picks the strategy by the lookup's size in bytes: a small one is
    broadcast, so the large side is joined where it lies. For a lookup beyond
    that size, ``salt_buckets`` spreads each large-side key over that many tasks
    and copies the lookup once per bucket, so a key holding a large share of the
    rows does not land in one task.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not salt_buckets:
        return big.join(small, list(on), how)
    # The salt is a hash of the row itself, so a retried task puts every row
    # in the same bucket again.
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def as_of_join(
    big: DataFrame, versions: DataFrame, on: str, at: str, since: str, salt_buckets: int | None = None
) -> DataFrame:
    """Give each row the version of its key that was valid at the row's own time.

    ``versions`` has any number of rows for each key ``on``. A row takes the one with the greatest ``since`` among
    those not after its ``at``; if none has started yet, the first one. Equal ``since`` are settled by the other
    columns. Rows without a key or a time, or whose key has no version, get nulls. All rows stay, once each.

    The versions of a key are gathered into one sorted array, so the large side meets one row per key and is not
    sorted or ranked. That suits histories that are short for each key; ``salt_buckets`` is that of :func:`lookup_join`.
    """
    carried = [c for c in versions.columns if c not in (on, since)]
    known = versions.where(F.col(on).isNotNull() & F.col(since).isNotNull())
    history = known.groupBy(on).agg(F.sort_array(F.collect_list(F.struct(since, *carried))).alias("_history"))
    joined = lookup_join(big, history, [on], "left", salt_buckets)
    started = F.filter("_history", lambda v: v[since] <= F.col(at))
    version = F.when(F.col(at).isNotNull(), F.coalesce(F.try_element_at(started, F.lit(-1)), F.try_element_at("_history", F.lit(1))))
    found = joined.withColumn("_version", version)
    return found.select(*big.columns, *[F.col(f"_version.{c}").alias(c) for c in (since, *carried)])
