"""Incremental ingest of landed nowcast files into the daily index table.

Landed files (Parquet files of nowcast lines, each holding whole nowcast files)
are read as a file stream.  Every micro-batch parses its lines, keeps complete
days and merges them into the table by ``(site_id, date)``.  Each stored row
carries its provenance ``(landed_at, file_id, line_no)``; backfilled rows carry
none and rank lowest.  The merge keeps the row with the greatest provenance, so
the result does not depend on how files are grouped into batches, on their
arrival order, on stops and restarts, or on a file being delivered twice.  The
stream's checkpoint records which files were applied, and no watermark is set,
so late files are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from horizoncast import presets
from horizoncast.operators.quality import validate_suite
from horizoncast.plans.index import INDEX_DAILY, INDEX_RULES, as_float, index_daily_rows, nowcast_batch
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert, write_feature_table

LINE_SCHEMA = "file_id bigint, line_no int, site_id bigint, landed_at timestamp, line string"

PROVENANCE = ("src_landed_at", "src_file_id", "src_line_no")

INDEX_DAILY_TRACKED = FeatureTable(
    name=INDEX_DAILY.name, version=INDEX_DAILY.version, keys=INDEX_DAILY.keys, time=INDEX_DAILY.time,
    description=INDEX_DAILY.description + " With the provenance of each row.",
    columns=INDEX_DAILY.columns + (
        ("src_landed_at", "timestamp", "Arrival of the nowcast file holding the row; null if backfilled"),
        ("src_file_id", "bigint", "Nowcast file holding the row; null if backfilled"),
        ("src_line_no", "int", "Line of the row in its nowcast file; null if backfilled")),
)


def backfill_tracked(spark: SparkSession, records: DataFrame, root: str) -> str:
    """Write the backfilled daily index table with empty provenance."""
    rows = index_daily_rows(records).select(
        *INDEX_DAILY.names, F.lit(None).cast("timestamp").alias("src_landed_at"),
        F.lit(None).cast("bigint").alias("src_file_id"), F.lit(None).cast("int").alias("src_line_no"))
    return write_feature_table(rows, INDEX_DAILY_TRACKED, root)


def fold_lines(spark: SparkSession, lines: DataFrame, root: str, epoch: int | None = None) -> None:
    """Merge the complete days of a batch of nowcast lines into the table."""
    best = nowcast_batch(lines)
    batch = as_float(best.select(
        "site_id", "date", *presets.INDEX_MEASURES, F.col("landed_at").alias("src_landed_at"),
        F.col("file_id").alias("src_file_id"), F.col("line_no").alias("src_line_no"))).persist()
    report = validate_suite(batch, INDEX_RULES, table_name="index_daily")
    tag = "manual" if epoch is None else str(epoch)
    report.withColumn("batch", F.lit(tag)).write.mode("append").parquet(f"{root}/_reports/ingest")
    upsert(spark, INDEX_DAILY_TRACKED, root, batch, order=PROVENANCE)
    batch.unpersist()


def start_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str, *,
                 max_files_per_trigger: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the file stream over ``landing``, folding each micro-batch into the table.

    With ``available_now`` the query processes every landed file and stops; rerun
    it with the same ``checkpoint`` to pick up files landed since.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        fold_lines(batch.sparkSession, batch, root, epoch_id)

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint)
              .queryName(f"nowcast_ingest_{abs(hash(root)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     max_files_per_trigger: int = 8) -> DataFrame:
    """Fold every file landed so far and return the table (without provenance)."""
    q = start_ingest(spark, landing, root, checkpoint, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {q.exception()}")
    return read_feature_table(spark, INDEX_DAILY_TRACKED, root, columns=INDEX_DAILY.names)
