"""Continuous trip ingest with Structured Streaming.

Trip files land in a folder (one Parquet file per landed trip file, or per
group of files that arrived together). A file stream with the declared
all-text schema reads them oldest first; nothing is inferred. Every query
keeps a checkpoint, so a restart resumes after the last committed batch and
no file is counted twice or lost.

Each job returns the final table as a batch DataFrame once the stream has
processed every file present (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitstar.functions.parsing import key_to_date, trip_date_key
from transitstar.operators.conform import computed_once
from transitstar.operators.dimensions import lookup_key
from transitstar.sources.landing import TRIP_SCHEMA

WATERMARK_DAYS = 31
#: Files that one micro-batch takes at most; results don't depend on it.
FILES_PER_BATCH = 1000


def trip_file_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of landed trip rows, files taken oldest first, schema declared up front."""
    return (
        spark.readStream.schema(TRIP_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_path)
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_trip_files(spark: SparkSession, landing_path: str, table: str, checkpoint: str,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Append every landed trip file to the catalog table ``table`` exactly once.

    The table is created when absent. It must be the stream's own: the sink's
    log in its folder would hide files that other jobs write there.

    The file sink records each committed batch in the table's own metadata
    log, and the checkpoint records which files were read, so a stopped and
    restarted stream neither loses nor doubles a file. Returns the table.
    """
    stream = trip_file_stream(spark, landing_path, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table)
    )
    _run(query)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def running_daily_counts(spark: SparkSession, landing_path: str, dim: DataFrame, table_path: str,
                         checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Running trip counts per (date key, company key) while trip files stream in.

    Company keys come from a stream-static join with the fixed dimension.
    The counts live in the query's checkpointed state; every batch rewrites
    the count table from that state, so a retried batch writes the same rows.
    Late rows simply update their day's count.
    """
    stream = trip_file_stream(spark, landing_path, max_files_per_trigger).withColumn(
        "sk_data", trip_date_key(F.col("viagem"))
    )
    keyed = lookup_key(stream, dim, "empresa_operadora", "codigo_empresa", "sk_empresa")
    counts = keyed.groupBy("sk_data", "sk_empresa").agg(F.count(F.lit(1)).alias("trips"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(table_path).select("sk_data", "sk_empresa", "trips")


def watermarked_daily_counts(spark: SparkSession, landing_path: str, table_path: str, checkpoint: str,
                             delay_days: int = WATERMARK_DAYS, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Daily trip counts under an event-time watermark, counting what it drops.

    Files are taken in arrival order. A row is judged against the latest event
    date of all rows with an earlier ``arrived_at``, less ``delay_days``, and
    dropped if dated before that; how files fall into micro-batches makes no
    difference. Rows without a valid date are ignored.

    Each micro-batch writes its counts for each date to its own ``batch_id``
    partition and passes on the arrivals that raised the latest event date (at
    most one for each calendar day). Both are overwritten on retry, so a
    restarted stream gives the same result. The returned table sums the batches.
    """
    peaks_path, counts_path = f"{table_path}/_watermark_state", f"{table_path}/counts"
    peaks_schema, counts_schema = "arrived_at timestamp, latest date", "sk_data int, accepted bigint, dropped bigint"
    # What the first batch starts from, and the result where no file has landed.
    spark.createDataFrame([], peaks_schema).write.mode("overwrite").parquet(f"{peaks_path}/batch_id=-1")
    spark.createDataFrame([], counts_schema).write.mode("overwrite").parquet(f"{counts_path}/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = computed_once(batch, {"sk_data": trip_date_key("viagem")}).where(F.col("sk_data").isNotNull())
        # The rows are read once; all that follows works on one count for each arrival and date.
        counted = dated.groupBy("arrived_at", "sk_data").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "_event", key_to_date("sk_data")
        ).persist()
        known = spark.read.schema(peaks_schema).parquet(f"{peaks_path}/batch_id={batch_id - 1}")
        arrivals = counted.groupBy("arrived_at").agg(F.max("_event").alias("latest"))
        # One row for each arrival from here on.
        earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = known.union(arrivals).groupBy("arrived_at").agg(F.max("latest").alias("latest")).withColumn(
            "_before", F.max("latest").over(earlier)
        )
        raised = marks.where(F.col("_before").isNull() | (F.col("latest") > F.col("_before")))
        raised.select("arrived_at", "latest").write.mode("overwrite").parquet(f"{peaks_path}/batch_id={batch_id}")

        late = F.coalesce(F.col("_event") < F.date_sub("_before", delay_days), F.lit(False))
        judged = counted.join(marks.select("arrived_at", "_before"), "arrived_at")
        judged.groupBy("sk_data").agg(
            F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("accepted"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("dropped")
        ).write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        counted.unpersist()

    query = (
        trip_file_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(counts_schema).parquet(counts_path).groupBy("sk_data").agg(
        F.sum("accepted").alias("accepted"), F.sum("dropped").alias("dropped")
    )
