"""The company dimension as a sequence of commits, one for each register run.

A commit writes the merged rows and the log up to itself to new folders, then points the dimension table at them. That
last step is the commit: a merge that stops before it changes nothing that anyone reads, and the next call starts again at the
first run that isn't in the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.plans import model
from transitstar.plans.history import complete_register
from transitstar.plans.model import UNKNOWN_SK
from transitstar.sources.lake import Lake
from transitstar.sources.landing import Landing

LOG_SCHEMA = "version int, run_id string, inserted bigint, updated bigint, deleted bigint, row_count bigint"
LOG_SUFFIX = "_log"
DIMENSION = "dim_empresa_versionada"
# Marks the folders of commits; the rows before the first one lie elsewhere.
COMMIT = "_commit_"


def _changes(before: DataFrame, source: DataFrame) -> tuple[int, int, int]:
    """How many source codes are new, how many are known, and how many rows of ``before`` are no longer in the source."""
    known = before.select("codigo_empresa").where("codigo_empresa is not null").distinct()
    updated = source.join(known, "codigo_empresa", "left_semi").count()
    gone = before.where(F.col("sk_empresa") != UNKNOWN_SK).join(source, "codigo_empresa", "left_anti")
    return source.count() - updated, updated, gone.count()


def commit_log(lake: Lake) -> DataFrame:
    """The log of the stored dimension's commits; empty before the first."""
    name = lake.name("gold", DIMENSION)
    place = lake.location(name) if lake.exists(name) else ""
    if COMMIT not in place:
        return lake.spark.createDataFrame([], LOG_SCHEMA)
    return lake.spark.read.schema(LOG_SCHEMA).parquet(place + LOG_SUFFIX)


def commit_register_runs(lake: Lake, prior: DataFrame, register: DataFrame) -> DataFrame:
    """Merge each run of ``register`` that isn't committed yet into the stored dimension, in order; return the log.

    ``prior`` is the dimension before the first run. ``register`` has the valid runs' rows with ``run_id`` and its instant ``run_ts``.
    The log has the company codes that each commit inserted and updated, the rows it deleted, and the rows after it.
    """
    name = lake.name("gold", DIMENSION)
    database, table = name.split(".")

    dimension = prior.select("sk_empresa", "codigo_empresa", "nome_empresa", "_data_processamento")
    if not lake.exists(name):
        lake.publish(dimension, name)
    done = commit_log(lake).agg(F.max("version"), F.max("run_id")).first()
    runs = register.select("run_id", "run_ts").distinct().orderBy("run_id")
    waiting = runs.where(F.col("run_id") > F.lit(done[1] or "")).collect()
    for version, run in enumerate(waiting, (done[0] or 0) + 1):
        rows = register.where(F.col("run_id") == run.run_id)
        source = model.operator_source(model.silver_operators(rows))
        before = lake.table(name)
        path = f"{lake.root}/{database}.db/{table}{COMMIT}{uuid.uuid4().hex[:12]}"
        model.merge_operators(before, source, run.run_ts).write.parquet(path)
        entry = (version, run.run_id, *_changes(before, source), lake.spark.read.parquet(path).count())
        log = commit_log(lake).union(lake.spark.createDataFrame([entry], LOG_SCHEMA))
        log.coalesce(1).write.parquet(path + LOG_SUFFIX)
        lake.point_at(name, path)
    return commit_log(lake)


def operator_dimension_commits(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Merge every stored register run into the company dimension as one commit each, and return the commit log."""
    landing = Landing(spark, landing_dir)
    return commit_register_runs(lake or Lake.fresh(spark), landing.table("operator_dim_prior"), complete_register(landing))
