"""Versioned snapshot runs of the bronze layer.

Every bronze load stores a full copy of its dataset as a new *run*, named by
the load instant as ``yyyy-MM-ddTHH-mm-ssZ`` (UTC). In the catalog a bronze
dataset is one Parquet table partitioned by ``run_id``, so readers prune to one
run and retention drops whole partitions.

The run listing (``dataset``, ``run_id`` and, where known, a completion flag)
is handled as a table too: choosing the newest run and choosing the runs to
expire are window and aggregate queries over it, never driver-side sorting.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitstar.functions.keys import instant, run_id_for, to_micros
from transitstar.functions.parsing import is_run_id_shape, run_ts
from transitstar.operators.conform import stamp
from transitstar.sources.lake import Lake

RUN_COLUMN = "run_id"
STAMP_COLUMN = "processing_timestamp"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def write_snapshot(lake: Lake, df: DataFrame, table: str, at: datetime) -> str:
    """Store ``df`` as run ``at`` of the bronze ``table`` and return the run id.

    Adds ``processing_timestamp`` = ``at`` and the ``run_id`` partition. Other
    runs are untouched and writing the same run again replaces it. Columns new
    to the table are added to its schema; runs written before read them as
    NULL, and columns this run lacks are stored as NULL.
    """
    spark = lake.spark
    run_id = run_id_for(at)
    name = lake.name("bronze", table)
    staged = stamp(df, STAMP_COLUMN, at)
    payload = [c for c in staged.columns if c != RUN_COLUMN]

    if not lake.exists(name):
        lake.ensure_table(staged.withColumn(RUN_COLUMN, F.lit(run_id)), name, [RUN_COLUMN])
    existing = {f.name: f for f in spark.table(name).schema.fields}
    new_fields = [f for f in staged.schema.fields if f.name not in existing and f.name != RUN_COLUMN]
    if new_fields:
        added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({added})")
        spark.catalog.refreshTable(name)

    columns = [f for f in spark.table(name).schema.fields if f.name != RUN_COLUMN]
    select = [
        (F.col(f"`{f.name}`") if f.name in payload else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in columns
    ]
    view = f"snapshot_{table}_{to_micros(at)}"
    staged.select(*select).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({RUN_COLUMN} = '{run_id}') "
        f"SELECT * FROM `{view}`"
    )
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)
    return run_id


def read_run(lake: Lake, table: str, run_id: str) -> DataFrame:
    """Rows of one run of a bronze table (a partition-pruned scan)."""
    return lake.table(lake.name("bronze", table)).where(F.col(RUN_COLUMN) == run_id)


def stored_runs(lake: Lake, table: str, dataset: str) -> DataFrame:
    """Run listing of a bronze table: ``dataset``, ``run_id``, complete flag.

    Read from the catalog's partition list, not from the data files.
    """
    name = lake.name("bronze", table)
    parts = lake.spark.sql(f"SHOW PARTITIONS {_quote(name)}")
    return parts.select(
        F.lit(dataset).alias("dataset"),
        F.regexp_extract(F.col("partition"), rf"^{RUN_COLUMN}=(.*)$", 1).alias(RUN_COLUMN),
        F.lit(True).alias("has_success_marker"),
    )


def with_run_ts(runs: DataFrame, run_col: str = RUN_COLUMN) -> DataFrame:
    """Add ``run_ts``: the instant a run id names, NULL for malformed or impossible ids."""
    return runs.withColumn("run_ts", run_ts(F.col(run_col)))


def latest_runs(
    runs: DataFrame,
    by: Sequence[str] = ("dataset",),
    run_col: str = RUN_COLUMN,
    complete_col: str | None = "has_success_marker",
) -> DataFrame:
    """Newest valid (and complete, when ``complete_col`` is given) run per group.

    Invalid ids never win; a run dated in the future still counts. Groups with
    no such run are absent. One aggregate over the listing: ``max_by`` keeps the
    whole row of the greatest instant.
    """
    listed = with_run_ts(runs, run_col).where(F.col("run_ts").isNotNull())
    if complete_col:
        listed = listed.where(F.col(complete_col))
    payload = [c for c in listed.columns if c not in by]
    best = listed.groupBy(*by).agg(F.max_by(F.struct(*payload), F.col("run_ts")).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in payload])


def latest_run_id(runs: DataFrame, dataset: str, complete_col: str | None = "has_success_marker") -> str:
    """Id of the newest valid complete run of one dataset; raises when there is none.

    Returns one scalar to the driver, so that the snapshot read becomes a
    partition filter.
    """
    row = (
        latest_runs(runs.where(F.col("dataset") == dataset), complete_col=complete_col)
        .select(RUN_COLUMN)
        .first()
    )
    if row is None:
        raise RuntimeError(f"no valid complete snapshot run for dataset {dataset!r}")
    return row[0]


def retention(
    runs: DataFrame,
    now: datetime,
    keep_days: int = 3,
    keep_min_runs: int = 3,
    by: Sequence[str] = ("dataset",),
    run_col: str = RUN_COLUMN,
) -> DataFrame:
    """Mark each distinct run kept or expired.

    A valid run is kept when its instant is at or after ``now - keep_days``
    (future runs included) or it is among the ``keep_min_runs`` newest valid
    runs of its group. Malformed and impossible ids are never expired and do
    not count toward the minimum. Adds ``run_ts``, ``rank`` and ``expired``.
    """
    cutoff = instant(now - timedelta(days=keep_days))
    distinct = runs.dropDuplicates([*by, run_col])
    listed = with_run_ts(distinct, run_col)
    w = Window.partitionBy(*by).orderBy(F.col("run_ts").desc_nulls_last(), F.col(run_col).desc())
    ranked = listed.withColumn(
        "rank", F.when(F.col("run_ts").isNotNull(), F.row_number().over(w))
    )
    expired = (
        F.col("run_ts").isNotNull() & (F.col("run_ts") < cutoff) & (F.col("rank") > keep_min_runs)
    )
    return ranked.withColumn("expired", F.coalesce(expired, F.lit(False)))


def expired_runs(runs: DataFrame, now: datetime, keep_days: int = 3, keep_min_runs: int = 3,
                 by: Sequence[str] = ("dataset",)) -> DataFrame:
    """The runs retention removes: ``by`` columns, ``run_id``, ``run_ts``."""
    marked = retention(runs, now, keep_days, keep_min_runs, by)
    return marked.where("expired").select(*by, RUN_COLUMN, "run_ts")


def folder_issues(runs: DataFrame, now: datetime, run_col: str = RUN_COLUMN,
                  complete_col: str = "has_success_marker") -> DataFrame:
    """Reasons not to trust a snapshot folder, one row per folder and reason.

    ``malformed``: the id lacks the run-id shape. ``impossible``: it has the
    shape but names no real instant. ``incomplete``: no success marker.
    ``future``: a valid id dated after ``now``.
    """
    listed = with_run_ts(runs, run_col)
    shape = is_run_id_shape(F.col(run_col))
    reasons: list[Column] = [
        F.when(~shape, F.lit("malformed")),
        F.when(shape & F.col("run_ts").isNull(), F.lit("impossible")),
        F.when(~F.coalesce(F.col(complete_col), F.lit(False)), F.lit("incomplete")),
        F.when(F.col("run_ts") > instant(now), F.lit("future")),
    ]
    keep = [c for c in runs.columns if c not in (complete_col,)]
    return (
        listed.select(*keep, F.explode(F.array(*reasons)).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([*[c for c in keep if c in ("dataset", run_col)], "reason"])
    )
