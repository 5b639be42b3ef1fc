"""A lasting table of solar-wind minutes, folded from live feed documents.

The live service keeps seven days; every fetched document repeats most of the one
before it.  Documents are read as a stream.  A minute of the table has one part per
kind of document, plasma and magnetic, and each part carries where it comes from:
arrival, document and row.  Merging keeps the greatest part of each kind, so the table
is the same for any order or grouping of arrivals, after restarts, and when a document
arrives twice.  No watermark is set: late documents are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from horizoncast.functions import parse_utc
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert

DOC_SCHEMA = "doc_id bigint, probe_id bigint, kind string, fetched_at timestamp, body string"
SOURCE = "fetched_at timestamp, doc_id bigint, row_no int"
MEASURES = {"plasma": ["density", "speed", "temperature"], "mag": ["bz_gsm"]}

SOLAR_MINUTES = FeatureTable(
    name="solar_minutes", version=1, keys=("probe_id", "ts"), time="ts",
    description="Solar-wind readings per probe and minute, the newest document of each kind winning whole.",
    columns=(("probe_id", "bigint", "Spacecraft probe id"), ("ts", "timestamp", "Minute of the reading, UTC"))
    + tuple((kind, f"struct<{', '.join(f'{c.split()[0]}: {c.split()[1]}' for c in SOURCE.split(', '))}, "
             f"{', '.join(f'{m}: double' for m in measures)}>", f"Newest {kind} reading, led by where it comes from")
            for kind, measures in MEASURES.items()),
)


def parse_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings of feed documents, and the documents that hold none.

    A body is a JSON array of arrays, its first element naming the columns.  Returns
    ``(readings, rejected)``: one reading per data row with a valid ``time_tag``, as the
    table's columns, and ``doc_id, reason`` of every other body or kind.
    """
    parsed = docs.withColumn("_a", F.from_json("body", "array<array<string>>"))
    header = F.get("_a", 0)
    reason = (F.when(~F.coalesce(F.col("kind").isin(*MEASURES), F.lit(False)), F.concat(F.lit("unknown kind "), F.coalesce("kind", F.lit("null"))))
              .when(header.isNull(), "body is not a JSON array of arrays")
              .when(~F.coalesce(F.array_contains(header, "time_tag"), F.lit(False)), "no column time_tag"))
    rejected = parsed.select("doc_id", reason.alias("reason")).where("reason is not null")

    def cells(row: Column, i: Column) -> Column:
        def cell(name: str) -> Column:
            place = F.array_position(header, name).cast("int")
            return F.try_element_at(row, F.when(place > 0, place))
        measures = [cell(m).try_cast("double").alias(m) for ms in MEASURES.values() for m in ms]
        return F.struct(i.alias("row_no"), cell("time_tag").alias("time_tag"), *measures)

    data = F.slice("_a", 2, F.greatest(F.size("_a") - 1, F.lit(0)))
    rows = (parsed.where(reason.isNull()).select("probe_id", "kind", "fetched_at", "doc_id", F.inline(F.transform(data, cells)))
            .withColumn("ts", parse_utc("time_tag")).where("ts is not null"))
    parts = [F.max(F.when(F.col("kind") == kind, F.struct("fetched_at", "doc_id", "row_no", *measures))).alias(kind)
             for kind, measures in MEASURES.items()]
    return rows.groupBy("probe_id", "ts").agg(*parts), rejected


def fold_documents(docs: DataFrame, root: str) -> None:
    """Merge a batch of feed documents into the table; unreadable ones go to the quarantine."""
    readings, rejected = parse_documents(docs)
    rejected.write.mode("append").parquet(f"{root}/solar_minutes_quarantine")
    upsert(docs.sparkSession, SOLAR_MINUTES, root, readings, greatest=True)


def start_solar_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str, *,
                       max_files_per_trigger: int = 64, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing``, Parquet files of feed documents.

    With ``available_now`` the query processes every landed file and stops; rerun it with
    the same ``checkpoint`` to pick up files landed since.
    """
    stream = (spark.readStream.schema(DOC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (stream.writeStream.foreachBatch(lambda batch, _epoch: fold_documents(batch, root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def solar_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The table as readings: one row per probe and minute that either kind holds."""
    return read_feature_table(spark, SOLAR_MINUTES, root).select(
        "probe_id", "ts", *[F.col(f"{kind}.{m}").alias(m) for kind, measures in MEASURES.items() for m in measures])


def ingest_solar_documents(spark: SparkSession, landing: str, root: str, checkpoint: str, **options) -> DataFrame:
    """Fold every document landed so far and return the readings."""
    start_solar_ingest(spark, landing, root, checkpoint, **options).awaitTermination()
    return solar_minutes(spark, root)
