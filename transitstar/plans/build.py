"""Table jobs of the bronze → silver → gold build, and the layered build itself.

Each job takes a :class:`~transitstar.sources.lake.Lake` (where tables are
published), a :class:`~transitstar.sources.landing.Landing` (the landed raw
tables) and a build instant, publishes its table and returns it as stored.
Rerunning a job with the same instant leaves the same table, so a stopped
build resumes by rerunning from the failed layer.

The functions of the form ``name(spark, landing_dir)`` run one job end to
end against a fresh lake under the session's checkpoint directory and return
the published rows.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitstar.functions.keys import instant
from transitstar.functions.parsing import trip_date_key
from transitstar.operators.calendar import calendar_dimension as calendar_rows
from transitstar.operators.conform import normalize_headers
from transitstar.operators.ingest import parse_records
from transitstar.operators.joins import lookup_join
from transitstar.operators.quality import run_checks
from transitstar.plans import model
from transitstar.plans.model import (
    DAY_TYPE_DATASET,
    INTERRUPTION_DATASET,
    OPERATOR_DATASET,
    RUN_INSTANT,
    TRIP_DATASET,
)
from transitstar.sources.lake import Lake, shared_dir
from transitstar.sources.landing import Landing, read_delimited
from transitstar.sources.snapshots import (
    latest_run_id,
    read_run,
    retention,
    stored_runs,
    write_snapshot,
)

KEEP_DAYS = 3
KEEP_MIN_RUNS = 3

FACT_PARTITION = "sk_data"


# -- bronze ------------------------------------------------------------------
def expire_runs(lake: Lake, table: str, dataset: str, listing: DataFrame | None, now: datetime,
                keep_days: int = KEEP_DAYS, keep_min_runs: int = KEEP_MIN_RUNS) -> list[str]:
    """Apply retention to a bronze table and return the expired run ids.

    The runs considered are the table's own plus ``listing`` (other stored
    runs of the dataset). Expired runs that the table holds are dropped with
    their files. Only the expired ids, a handful of short strings, reach the
    driver.
    """
    runs = stored_runs(lake, table, dataset)
    if listing is not None:
        runs = listing.where(F.col("dataset") == dataset).select(
            "dataset", "run_id", "has_success_marker"
        ).unionByName(runs)
    marked = retention(runs, now, keep_days, keep_min_runs)
    expired = [r[0] for r in marked.where("expired").select("run_id").collect()]
    held = {r[0] for r in stored_runs(lake, table, dataset).select("run_id").collect()}
    lake.drop_partitions(lake.name("bronze", table), "run_id", [r for r in expired if r in held])
    return expired


def ingest_snapshot(lake: Lake, rows: DataFrame, table: str, dataset: str, at: datetime,
                    listing: DataFrame | None = None) -> DataFrame:
    """Land ``rows`` as a new bronze run (names normalised), expire old runs, return the run."""
    run_id = write_snapshot(lake, normalize_headers(rows), table, at)
    expire_runs(lake, table, dataset, listing, at)
    return read_run(lake, table, run_id)


def bronze_trips(lake: Lake, landing: Landing, at: datetime = RUN_INSTANT) -> DataFrame:
    """All landed trip-log rows as one new bronze run of the trip dataset."""
    return ingest_snapshot(lake, landing.trip_log(), TRIP_DATASET, TRIP_DATASET, at,
                           landing.table("run_folders"))


def bronze_lookup(lake: Lake, landing: Landing, dataset: str, at: datetime = RUN_INSTANT) -> DataFrame:
    """A lookup dataset's landed CSV lines parsed into a new bronze run.

    Fields are matched to columns by each file's own normalised header.
    """
    lines = landing.table("raw_lines").where(F.col("dataset") == dataset)
    records = parse_records(lines).drop("source_file", "line_no")
    return ingest_snapshot(lake, records, dataset, dataset, at, landing.table("run_folders"))


def bronze_csv_files(lake: Lake, path: str, dataset: str, at: datetime = RUN_INSTANT,
                     listing: DataFrame | None = None, strict_headers: bool = False) -> DataFrame:
    """Land ``;``-separated CSV files (a folder or glob) as a new bronze run of ``dataset``.

    Every column stays text and header names are normalised. Files are
    combined by column position unless ``strict_headers`` asks Spark to
    check every file's header against the first.
    """
    rows = read_delimited(lake.spark, path, strict_headers=strict_headers)
    return ingest_snapshot(lake, rows, dataset, dataset, at, listing)


# -- silver ------------------------------------------------------------------
def _silver(lake: Lake, table: str, rows: DataFrame) -> DataFrame:
    return lake.publish(rows, lake.name("silver", table))


def publish_silver_trips(lake: Lake, trips: DataFrame) -> DataFrame:
    return _silver(lake, TRIP_DATASET, model.silver_trips(trips))


def publish_silver_operators(lake: Lake, landing: Landing) -> DataFrame:
    return _silver(lake, OPERATOR_DATASET, model.silver_operators(model.latest_operator_rows(landing)))


def publish_silver_day_types(lake: Lake, landing: Landing) -> DataFrame:
    return _silver(lake, DAY_TYPE_DATASET, model.silver_day_types(landing.table("day_types")))


def publish_silver_interruptions(lake: Lake, landing: Landing) -> DataFrame:
    return _silver(lake, "interrupcao_viagem", model.silver_interruptions(landing.table("interruption_codes")))


# -- gold --------------------------------------------------------------------
def publish_calendar(lake: Lake, at: datetime = RUN_INSTANT) -> DataFrame:
    return lake.publish(calendar_rows(lake.spark, at=at), lake.name("common", "dim_data"))


def publish_operator_dimension(lake: Lake, prior: DataFrame | None, at: datetime = RUN_INSTANT,
                               sync: bool = True) -> DataFrame:
    """Merge the silver company table into the company dimension and store the result.

    The stored dimension is created empty when absent. ``prior``, when given,
    is the dimension as an earlier build left it and is the merge target;
    otherwise the stored table is. A failed merge leaves the stored dimension as it was, and readers
    get either the rows before the merge or those after it.
    """
    name = lake.name("gold", "dim_empresa")
    source = model.operator_source(lake.table(lake.name("silver", OPERATOR_DATASET)))
    lake.ensure_table(source.withColumn("_data_processamento", F.current_timestamp()), name)
    target = lake.table(name) if prior is None else prior
    # The stored job checks that no code has two source rows, as a MERGE would.
    merged = model.merge_operators(target, source, at, sync, validate_source=True)
    return lake.publish(merged, name)


def publish_trip_fact(lake: Lake, at: datetime = RUN_INSTANT) -> DataFrame:
    """Rebuild the trip fact in full from silver trips and the company dimension."""
    fact = model.trip_fact(
        lake.table(lake.name("silver", TRIP_DATASET)), lake.table(lake.name("gold", "dim_empresa")), at
    )
    return lake.publish(fact, lake.name("gold", "fato_viagem"), partition_by=[FACT_PARTITION])


def refresh_trip_fact(lake: Lake, trips: DataFrame, dim: DataFrame, new_since: datetime,
                      at: datetime = RUN_INSTANT) -> DataFrame:
    """Rebuild only the fact's date partitions touched by files arrived since ``new_since``.

    Touched keys are the date keys of rows in new files (NULL included), found
    once and kept in the checkpoint directory. Those partitions are rebuilt
    from every landed row, old and new, and overwritten; all other partitions
    keep their files. Returns the rebuilt partitions as stored.
    """
    name = lake.name("gold", "fato_viagem")
    # A calendar day, with NULL folded to -1, which is never one.
    day = F.coalesce(trip_date_key(F.col("viagem")), F.lit(-1))
    shared_dir(lake.spark)
    touched = trips.where(F.col("arrived_at") >= instant(new_since)).select(day.alias("_touched")).distinct().checkpoint()
    affected = lookup_join(trips.withColumn("_touched", day), touched, ["_touched"], "left_semi").drop("_touched")
    lake.replace_partitions(model.trip_fact(model.silver_trips(affected), dim, at), name, [FACT_PARTITION])
    stored = lake.table(name).withColumn("_touched", F.coalesce(FACT_PARTITION, F.lit(-1)))
    return lookup_join(stored, touched, ["_touched"], "left_semi").drop("_touched")


def check_gold(lake: Lake, label: str | None = None) -> DataFrame:
    """Gold checks: the company dimension's surrogate key is unique. Raises on failure.

    ``label`` names the table in the report, if not by its name in the lake.
    """
    name = lake.name("gold", "dim_empresa")
    return run_checks([
        (lake.table(name), ["sk_empresa"], {"table_name": label or name, "column_name": "sk_empresa"}),
    ])


# -- the layered build -------------------------------------------------------
LAYERS = ("bronze", "silver", "gold")


def layer_jobs(lake: Lake, landing: Landing, at: datetime,
               restore_prior: bool = True) -> dict[str, list[tuple[str, Callable[[], DataFrame]]]]:
    """Jobs of each layer, in run order.

    Silver jobs read the newest valid bronze run of their dataset and fail if
    there is none. With ``restore_prior`` the company dimension is merged into
    the landed prior dimension (``operator_dim_prior``); without it, into the
    dimension the lake already stores (empty on a first build).
    """
    def lookup(table: str, dataset: str, shape: Callable) -> Callable[[], DataFrame]:
        return lambda: _silver(lake, table, shape(_plain_names(_newest_run(lake, dataset))))

    prior = landing.table("operator_dim_prior") if restore_prior else None
    return {
        "bronze": [
            ("bronze_trip_ingest", lambda: bronze_trips(lake, landing, at)),
            ("bronze_operator_ingest", lambda: bronze_lookup(lake, landing, OPERATOR_DATASET, at)),
            ("bronze_day_type_ingest", lambda: bronze_lookup(lake, landing, DAY_TYPE_DATASET, at)),
            ("bronze_interruption_ingest", lambda: bronze_lookup(lake, landing, INTERRUPTION_DATASET, at)),
        ],
        "silver": [
            ("silver_trips", lambda: publish_silver_trips(lake, _newest_run(lake, TRIP_DATASET))),
            ("silver_operators", lookup(OPERATOR_DATASET, OPERATOR_DATASET, model.silver_operators)),
            ("silver_day_types", lookup(DAY_TYPE_DATASET, DAY_TYPE_DATASET, model.silver_day_types)),
            ("silver_interruptions", lookup("interrupcao_viagem", INTERRUPTION_DATASET, model.silver_interruptions)),
        ],
        "gold": [
            ("calendar_dimension", lambda: publish_calendar(lake, at)),
            ("operator_dimension", lambda: publish_operator_dimension(lake, prior, at)),
            ("trip_fact", lambda: publish_trip_fact(lake, at)),
        ],
    }


def _newest_run(lake: Lake, dataset: str) -> DataFrame:
    """Rows of the newest bronze run with a valid id, found in the partition list; raises when there is none."""
    if not lake.exists(lake.name("bronze", dataset)):
        raise RuntimeError(f"no bronze run for dataset {dataset!r}")
    return read_run(lake, dataset, latest_run_id(stored_runs(lake, dataset, dataset), dataset))


def _plain_names(rows: DataFrame) -> DataFrame:
    """Columns named without accents, as files spell a header either way; two spellings become one column."""
    spellings: dict[str, list[str]] = {}
    for name in rows.columns:
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
        spellings.setdefault(plain, []).append(f"`{name}`")
    return rows.select(*[F.coalesce(*names).alias(plain) for plain, names in spellings.items()])


def run_layers(lake: Lake, landing: Landing, layer: str = "all", at: datetime = RUN_INSTANT,
               restore_prior: bool = True) -> DataFrame:
    """Run the chosen layer (or all, in order) and report the rows each table received.

    ``layer`` is ``bronze``, ``silver``, ``gold`` or ``all`` (case ignored);
    anything else fails before any write. The first failing job stops the
    build; tables already written stay. ``restore_prior`` chooses the company
    dimension's merge target (see :func:`layer_jobs`).
    """
    chosen = layer.strip().lower()
    if chosen != "all" and chosen not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS + ('all',)}")
    jobs = layer_jobs(lake, landing, at, restore_prior)
    counts = []
    for name in LAYERS:
        if chosen not in ("all", name):
            continue
        for table_name, job in jobs[name]:
            counts.append((name, table_name, int(job().count())))
    return lake.spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
