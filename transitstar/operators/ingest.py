"""Parsing of landed text lines and header lines.

Landed files arrive as lines (``source_file``, ``line_no``, ``line``) and
header lines. Splitting, naming and matching fields to columns are Spark
expressions and joins over those rows, so a file of any size is parsed in
parallel; only the distinct header names reach the driver, to fix the
output schema.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitstar.functions.text import normalize_name_col, split_outside_quotes, unquote_field
from transitstar.operators.joins import lookup_join

BLANK_LINE = r"^\s*\z"


def header_names(headers: DataFrame, line_col: str = "header_line", sep: str = ";",
                 keys: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per file and header position with raw and normalised names.

    The header is split on every ``sep``. An empty normalised name becomes
    ``_c<position - 1>``. ``is_duplicate`` flags names that occur at another
    position of the same file.
    """
    exploded = headers.select(
        *keys, F.posexplode(F.split(F.col(line_col), sep, -1)).alias("pos0", "raw_name")
    )
    norm = normalize_name_col(F.col("raw_name"))
    named = exploded.select(
        *keys,
        (F.col("pos0") + 1).cast("int").alias("position"),
        "raw_name",
        F.when(norm == "", F.concat(F.lit("_c"), F.col("pos0").cast("string")))
        .otherwise(norm)
        .alias("normalized_name"),
    )
    same = Window.partitionBy(*keys, "normalized_name")
    return named.withColumn("is_duplicate", F.count(F.lit(1)).over(same) > 1)


def delimited_fields(lines: DataFrame, sep: str = ";", header_lines: int = 1) -> DataFrame:
    """Split data lines into fields, one row per line and field.

    The first ``header_lines`` lines of each file and blank lines are skipped.
    Separators inside double quotes are kept and the quotes removed; other
    fields keep their spaces. Every field of the line is returned (no padding
    or truncation); an empty field is NULL.
    """
    data = lines.where((F.col("line_no") > header_lines) & ~F.col("line").rlike(BLANK_LINE))
    fields = data.select(
        "source_file", "line_no",
        F.posexplode(split_outside_quotes(F.col("line"), sep)).alias("pos0", "raw"),
    )
    value = unquote_field(F.col("raw"))
    return fields.select(
        "source_file", "line_no",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.when(value == "", F.lit(None).cast("string")).otherwise(value).alias("value"),
    )


def parse_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Records of delimited files, fields matched to columns by each file's header.

    Line 1 of each file is its header, normalised as bronze names columns.
    Every later non-blank line is one record. A field past the header's last
    column is dropped; a column the line or the file lacks is NULL. The output
    columns are the union of all files' names, ordered by the first file (by
    name) that has each, then position. Raises when two headers of one file
    normalise to the same name.

    Each line is split once into an array and joined to its file's array of
    header names (one row per file, broadcast when its measured size allows);
    every output column then picks its field by position in that array. The
    lines are never exploded into one row per field.
    """
    headers = header_names(
        lines.where(F.col("line_no") == 1).select("source_file", F.col("line").alias("header_line")),
        sep=sep,
    )
    clash = headers.where("is_duplicate").select("source_file", "normalized_name").first()
    if clash is not None:
        raise ValueError(
            f"two headers of {clash['source_file']} normalise to {clash['normalized_name']!r}"
        )
    order = (
        headers.groupBy("normalized_name")
        .agg(F.min(F.struct("source_file", "position")).alias("first"))
        .orderBy("first.source_file", "first.position")
        .select("normalized_name")
        .collect()
    )
    names = [r[0] for r in order]

    per_file = headers.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.struct("position", "normalized_name"))).alias("_cols")
    ).select("source_file", F.transform("_cols", lambda c: c["normalized_name"]).alias("_names"))
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(BLANK_LINE)).select(
        "source_file", "line_no", split_outside_quotes(F.col("line"), sep).alias("_fields")
    )
    named = lookup_join(data, per_file, ["source_file"], "left")

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        raw = F.try_element_at(F.col("_fields"), F.when(pos > 0, pos))
        value = unquote_field(raw)
        return F.when(value != "", value).alias(name)

    return named.select("source_file", "line_no", *[field(n) for n in names])
