"""Reports over the snapshot store's run listing.

``run_folders`` lists every stored snapshot folder of every dataset with its
size and completion marker. These reports pick the run each later layer
reads, the runs retention removes, the folders no reader should trust, and
the storage retention frees.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.plans import sql_fragments as sql
from transitstar.plans.model import RUN_INSTANT
from transitstar.sources.landing import Landing
from transitstar.sources.snapshots import expired_runs, folder_issues, latest_runs, retention

KEEP_DAYS = 3
KEEP_MIN_RUNS = 3


def _folders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Landing(spark, landing_dir).table("run_folders")


def latest_snapshot_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per dataset, the newest complete run with a valid id: the run silver reads."""
    latest = latest_runs(_folders(spark, landing_dir))
    return latest.select("dataset", "run_id", "run_ts", "object_count", "total_bytes")


def expired_snapshot_runs(spark: SparkSession, landing_dir: str, now: datetime = RUN_INSTANT) -> DataFrame:
    """Runs retention removes: older than three days and beyond the three newest valid runs."""
    return expired_runs(_folders(spark, landing_dir), now, KEEP_DAYS, KEEP_MIN_RUNS)


def invalid_run_folders(spark: SparkSession, landing_dir: str, now: datetime = RUN_INSTANT) -> DataFrame:
    """Folders no reader should trust, one row per folder and reason."""
    return folder_issues(_folders(spark, landing_dir), now).select("dataset", "run_id", "reason")


def snapshot_storage_by_dataset(spark: SparkSession, landing_dir: str,
                                now: datetime = RUN_INSTANT) -> DataFrame:
    """Folders, valid and complete runs, and bytes held before and after retention, per dataset.

    Folder rows that repeat one (dataset, run_id) are copies of one folder and
    count once.
    """
    folders = _folders(spark, landing_dir).dropDuplicates(["dataset", "run_id"])
    marked = retention(folders, now, KEEP_DAYS, KEEP_MIN_RUNS)
    return marked.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("folders"),
        F.count("run_ts").alias("valid_runs"),
        F.count(F.when(F.col("run_ts").isNotNull() & F.col("has_success_marker"), 1)).alias("complete_runs"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        (F.sum("total_bytes") - F.coalesce(F.sum(F.when(F.col("expired"), F.col("total_bytes"))), F.lit(0)))
        .cast("bigint").alias("bytes_after_retention"),
    )


# Reference SQL (DuckDB, landed tables as views) for the reports above.
_RUN_TS = sql.run_ts("run_id")

LATEST_SNAPSHOT_RUNS_SQL = f"""
SELECT dataset, run_id, run_ts, object_count, total_bytes FROM (
  SELECT *, {_RUN_TS} AS run_ts,
         row_number() OVER (PARTITION BY dataset ORDER BY run_id DESC) AS rn
  FROM run_folders WHERE has_success_marker AND {_RUN_TS} IS NOT NULL
) WHERE rn = 1
"""

_RANKED_RUNS = f"""
  SELECT dataset, run_id, total_bytes, has_success_marker, run_ts,
         CASE WHEN run_ts IS NOT NULL THEN row_number() OVER (
           PARTITION BY dataset ORDER BY run_ts DESC NULLS LAST, run_id DESC) END AS rnk
  FROM (SELECT DISTINCT ON (dataset, run_id) *, {_RUN_TS} AS run_ts FROM run_folders)
"""

_EXPIRED = ("run_ts IS NOT NULL AND run_ts < TIMESTAMPTZ '2025-10-13 03:00:00+00' AND rnk > 3")

EXPIRED_SNAPSHOT_RUNS_SQL = f"""
SELECT dataset, run_id, run_ts FROM ({_RANKED_RUNS}) WHERE {_EXPIRED}
"""

INVALID_RUN_FOLDERS_SQL = f"""
SELECT DISTINCT dataset, run_id, reason FROM (
  SELECT dataset, run_id, CASE
    WHEN NOT regexp_matches(run_id, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}-\\d{{2}}-\\d{{2}}Z$') THEN 'malformed'
    WHEN {_RUN_TS} IS NULL THEN 'impossible' END AS reason FROM run_folders
  UNION ALL SELECT dataset, run_id, 'incomplete' FROM run_folders WHERE NOT has_success_marker
  UNION ALL SELECT dataset, run_id, 'future' FROM run_folders
    WHERE {_RUN_TS} > TIMESTAMPTZ '2025-10-16 03:00:00+00'
) WHERE reason IS NOT NULL
"""

SNAPSHOT_STORAGE_BY_DATASET_SQL = f"""
SELECT dataset, count(*) AS folders, count(run_ts) AS valid_runs,
       count(*) FILTER (WHERE run_ts IS NOT NULL AND has_success_marker) AS complete_runs,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes,
       CAST(sum(total_bytes) - COALESCE(sum(total_bytes) FILTER (WHERE {_EXPIRED}), 0) AS BIGINT)
         AS bytes_after_retention
FROM ({_RANKED_RUNS}) GROUP BY dataset
"""
