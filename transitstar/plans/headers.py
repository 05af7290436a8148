"""Reports over landed header lines and lookup-file lines.

A trip-log file whose header differs from the expected column list is read
by position and silently misread; these reports show every file's
normalised names, how each drifts from the expected list, and the union of
names across files. ``delimited_scan`` splits lookup-file lines into fields
the way bronze parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.operators.ingest import delimited_fields, header_names
from transitstar.sources.landing import TRIP_COLUMNS, Landing


def _headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Landing(spark, landing_dir).table("csv_headers")


def header_normalization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every header name of every trip-log file, normalised, with collisions flagged."""
    names = header_names(_headers(spark, landing_dir))
    return names.select("source_file", "position", "raw_name", "normalized_name", "is_duplicate")


def header_drift_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trip-log file: expected names missing, unexpected names, order changes.

    ``reordered`` is true when the expected names a file has do not appear in
    the expected relative order. Array functions over each file's own name
    list keep this a per-row computation.
    """
    headers = _headers(spark, landing_dir)
    expected = F.array(*[F.lit(c) for c in TRIP_COLUMNS])
    names = header_names(headers)
    per_file = names.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.struct("position", "normalized_name"))).alias("cols")
    )
    found = F.transform(F.col("cols"), lambda s: s["normalized_name"])
    missing = F.filter(expected, lambda c: ~F.array_contains(F.col("found"), c))
    extra = F.filter(F.col("found"), lambda c: ~F.array_contains(expected, c))
    present_in_file_order = F.filter(F.col("found"), lambda c: F.array_contains(expected, c))
    present_in_expected_order = F.filter(expected, lambda c: F.array_contains(F.col("found"), c))
    report = per_file.select("source_file", found.alias("found")).select(
        "source_file",
        missing.alias("missing"),
        extra.alias("extra"),
        (F.array_distinct(present_in_file_order) != present_in_expected_order).alias("reordered"),
    )
    report = report.withColumn(
        "matches", (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered")
    )
    return headers.select("source_file", "arrived_at").join(report, "source_file", "left").select(
        "source_file", "arrived_at", "missing", "extra", "reordered", "matches"
    )


def trip_file_schema_union(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every normalised column name seen across trip-log files: files, positions, first and last arrival."""
    headers = _headers(spark, landing_dir)
    names = header_names(headers).join(headers.select("source_file", "arrived_at"), "source_file")
    return names.groupBy("normalized_name").agg(
        F.countDistinct("source_file").alias("files"),
        F.sort_array(F.collect_set("position")).alias("positions"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def delimited_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every data line of the landed lookup files split into its ``;``-separated fields."""
    lines = Landing(spark, landing_dir).table("raw_lines")
    return delimited_fields(lines)


# Reference SQL (DuckDB, landed tables as views).
_NORMALIZED = (
    "lower(regexp_replace(replace(replace(raw_name, chr(65279), ''), chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"
)

HEADER_NORMALIZATION_SQL = f"""
WITH parts AS (
  SELECT source_file, unnest(range(1, len(string_split(header_line, ';')) + 1)) AS position,
         unnest(string_split(header_line, ';')) AS raw_name FROM csv_headers),
named AS (
  SELECT source_file, CAST(position AS INTEGER) AS position, raw_name,
         CASE WHEN regexp_replace({_NORMALIZED}, '\\s+', '_', 'g') = '' THEN '_c' || (position - 1)
              ELSE regexp_replace({_NORMALIZED}, '\\s+', '_', 'g') END AS normalized_name FROM parts)
SELECT source_file, position, raw_name, normalized_name,
       count(*) OVER (PARTITION BY source_file, normalized_name) > 1 AS is_duplicate FROM named
"""

_NAMES = f"""
parts AS (
  SELECT source_file, arrived_at, unnest(range(1, len(string_split(header_line, ';')) + 1)) AS position,
         unnest(string_split(header_line, ';')) AS raw_name FROM csv_headers),
names AS (
  SELECT source_file, arrived_at, CAST(position AS INTEGER) AS position,
         CASE WHEN regexp_replace({_NORMALIZED}, '\\s+', '_', 'g') = '' THEN '_c' || (position - 1)
              ELSE regexp_replace({_NORMALIZED}, '\\s+', '_', 'g') END AS name FROM parts)
"""

TRIP_FILE_SCHEMA_UNION_SQL = f"""
WITH {_NAMES}
SELECT name AS normalized_name, count(DISTINCT source_file) AS files,
       list_sort(list_distinct(list(position))) AS positions, min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen
FROM names GROUP BY name
"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in TRIP_COLUMNS) + "]"

HEADER_DRIFT_REPORT_SQL = f"""
WITH {_NAMES},
per_file AS (SELECT source_file, any_value(arrived_at) AS arrived_at, list(name ORDER BY position) AS found
             FROM names GROUP BY source_file),
cmp AS (SELECT source_file, arrived_at, found,
               list_filter({_EXPECTED}, lambda c: NOT list_contains(found, c)) AS missing,
               list_filter(found, lambda c: NOT list_contains({_EXPECTED}, c)) AS extra,
               list_filter(found, lambda c: list_contains({_EXPECTED}, c)) AS known
        FROM per_file),
ord AS (SELECT *, list_filter(known, lambda c, i: list_position(known, c) = i)
                    <> list_filter({_EXPECTED}, lambda c: list_contains(found, c)) AS reordered FROM cmp)
SELECT source_file, arrived_at, missing, extra, reordered,
       len(missing) = 0 AND len(extra) = 0 AND NOT reordered AS matches
FROM ord
"""
