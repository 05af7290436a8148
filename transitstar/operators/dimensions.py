"""Dimension maintenance: deduplication, merges, the unknown member, key lookups."""

from __future__ import annotations

from datetime import datetime
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitstar.functions.keys import instant
from transitstar.operators.joins import lookup_join


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULL is one key), keeping the row with the smallest other columns.

    Deterministic, unlike ``dropDuplicates``: rows compare column by column in
    order, with NULL before any value. Partial aggregation runs before the
    shuffle, so a hot key costs one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    kept = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(*df.columns)


def assert_unique_source(source: DataFrame, on: Sequence[str]) -> None:
    """Raise when two source rows share a non-NULL key (they would hit one target row)."""
    present = F.lit(True)
    for c in on:
        present = present & F.col(c).isNotNull()
    dup = source.where(present).groupBy(*on).count().where("count > 1").first()
    if dup is not None:
        raise ValueError(f"merge source has several rows for one key: {dup.asDict()}")


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Sequence[str],
    stamp_col: str | None = None,
    at: datetime | None = None,
    delete_missing: Column | None = None,
    validate_source: bool = True,
    collapse_repeated: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` on equal keys; NULL never matches.

    Matched keys take the source's ``update`` columns, and target rows that
    repeat a matched key collapse into that one updated row; columns the
    source does not supply keep the smallest target value. With
    ``collapse_repeated`` off, each of those target rows is updated by itself. Source-only rows
    are inserted, with NULL in columns the source does not supply.
    Target-only rows are kept unless ``delete_missing``, an expression over
    the target's columns, is true for them (NULL counts as not true).
    ``stamp_col`` is set to ``at`` on updated and inserted rows; kept rows keep
    theirs. Several source rows for one key are rejected, as SQL ``MERGE``
    does (``validate_source=False`` skips that check for a source already
    grouped by key). Without ``delete_missing`` this is an upsert. The result
    has the target's columns and types.

    Plan: the source rows (with the target's extra columns looked up by key)
    plus the target rows whose key the source lacks (an anti join), so
    neither side is joined against more than one row per key.
    """
    if validate_source:
        assert_unique_source(source, on)
    cols = target.columns
    supplied = [c for c in dict.fromkeys([*on, *update]) if c in source.columns]
    carried = [c for c in cols if c not in supplied and c != stamp_col]

    updated = source.select(*supplied)
    if carried or not collapse_repeated:
        kept = F.struct(*(carried or on))
        if collapse_repeated:
            per_key = target.groupBy(*on).agg(F.min(kept).alias("_carried"))
        else:
            per_key = target.select(*on, kept.alias("_carried"))
        updated = updated.join(per_key, list(on), "left").select(
            *supplied, *[F.col(f"_carried.{c}").alias(c) for c in carried]
        )
    if stamp_col:
        updated = updated.withColumn(stamp_col, instant(at))

    src_keys = source.select(*[F.col(c).alias(f"_s_{c}") for c in on])
    cond = None
    for c in on:
        e = target[c] == src_keys[f"_s_{c}"]
        cond = e if cond is None else cond & e
    unmatched = target.join(src_keys, cond, "left_anti")
    if delete_missing is not None:
        unmatched = unmatched.where(~F.coalesce(delete_missing, F.lit(False)))

    return updated.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols]).unionByName(
        unmatched.select(*cols)
    )


def ensure_member(
    dim: DataFrame,
    member: Mapping[str, object],
    key: str,
    stamp_col: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Make the literal ``member`` row present exactly as given.

    Rows whose ``key`` equals the member's key are overwritten with it; when no
    row has the key, the member is inserted. ``stamp_col`` gets ``at`` on the
    member row.
    """
    values = {
        c: (instant(at) if c == stamp_col else F.lit(member.get(c))).cast(dim.schema[c].dataType)
        for c in dim.columns
    }
    is_member = F.coalesce(F.col(key) == F.lit(member[key]), F.lit(False))
    updated = dim.select(*[F.when(is_member, values[c]).otherwise(F.col(c)).alias(c) for c in dim.columns])
    # One global count of member rows; the member is added only where it is 0 (no join needed).
    missing = (
        dim.agg(F.count(F.when(is_member, 1)).alias("_members"))
        .where(F.col("_members") == 0)
        .select(*[values[c].alias(c) for c in dim.columns])
    )
    return updated.unionByName(missing)


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    sk: str,
    default: int = -1,
    out: str | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each fact row by exact key equality.

    Unmatched rows, NULL keys and NULL surrogate keys get ``default``. Every
    fact row is kept exactly once: the dimension is reduced to one row per key
    first (the smallest surrogate key wins if a key repeats). Spark broadcasts the
    dimension when its size allows, so the fact is not shuffled (see
    :func:`transitstar.operators.joins.lookup_join`).
    """
    out = out or sk
    keyed = (
        dim.where(F.col(dim_key).isNotNull())
        .groupBy(F.col(dim_key).alias("_lookup_key"))
        .agg(F.min(sk).alias("_sk"))
    )
    joined = lookup_join(fact.withColumn("_lookup_key", F.col(fact_key)), keyed, ["_lookup_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_sk"), F.lit(default)).cast("bigint")).drop(
        "_lookup_key", "_sk"
    )
