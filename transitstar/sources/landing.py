"""Reads of landed raw data.

The landing zone is a folder with one Parquet table per landed dataset
(``trip_log``, ``operator_snapshots``, ``run_folders``, ...). Raw CSV files
can also be read directly with :func:`read_delimited`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitstar.operators.conform import normalize_headers

# Text columns of a trip-log file, in the order of the expected header.
TRIP_COLUMNS = (
    "viagem", "linha", "sublinha", "pc", "saida", "chegada", "veiculo", "total_usuarios",
    "ocorrencia", "justificativa", "tipo_dia", "extensao", "empresa_operadora",
)

# Declared schema of landed trip rows: file, line, arrival, then all-text fields.
TRIP_SCHEMA = (
    "source_file string, line_no bigint, arrived_at timestamp, "
    + ", ".join(f"{c} string" for c in TRIP_COLUMNS)
)


class Landing:
    """The landed tables of one data drop, read from ``root/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trip_log(self, spread: int | None = None) -> DataFrame:
        """The landed trip rows.

        ``spread`` deals them over that many partitions first. It costs a full
        shuffle and only helps where a small table was written as one row
        group, which scans as a single task.
        """
        trips = self.table("trip_log")
        return trips if spread is None else trips.repartition(spread)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "UTF-8",
    strict_headers: bool = False,
    normalize: bool = True,
) -> DataFrame:
    """Read ``;``-separated text files with a header row, every column as text.

    Empty fields are NULL, short rows are NULL-padded and long rows truncated,
    a quoted field keeps its separators. Files are combined by column
    position; ``strict_headers`` makes Spark check each file's header against
    the first one instead. Header names are normalised (see
    :func:`transitstar.functions.normalize_name`) unless ``normalize`` is off.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("multiLine", False)
        .option("enforceSchema", not strict_headers)
        .option("mode", "PERMISSIVE")
    )
    df = reader.csv(path)
    return normalize_headers(df) if normalize else df
