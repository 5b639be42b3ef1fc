"""Shared plumbing of the text operators: per-text columns and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from horizoncast.session import remove_own_dir, run_dir, shared_dir


CHUNK_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _chunks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, a longer text alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, rows in zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist()):
        yield batch.slice(start, rows)


def text_chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows whose second column is a text, in slices of about ``size`` bytes of text."""
    return (chunk for batch in batches if batch.num_rows for chunk in _chunks(batch, size))


def with_text_columns(docs: DataFrame, compute: Callable[[list[bytes | None]], Sequence],
                      fields: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from each whole text.

    ``compute`` gets the UTF-8 bytes of a batch of texts (None for null) and returns
    one sequence per column of ``fields`` (DDL).  Batches are small, to bound memory.  ``keep`` names the columns to carry
    along, by default all.  A carried column with the name of a new one is replaced.
    """
    schema = StructType.fromDDL(fields)
    new = {f.name.lower() for f in schema}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    packed = docs.select(F.struct(*kept).alias("row"), F.col(text).cast("binary").alias("text"))
    types = [to_arrow_type(f.dataType) for f in schema]
    names = ["row", *(f.name for f in schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            columns = compute(part.column(1).to_pylist())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=names)

    out = StructType(packed.schema.fields[:1] + schema.fields)
    return packed.mapInArrow(run, out).select("row.*", *names[1:])


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back; its shuffle files are no longer needed and go at once."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder of the cluster's shared storage, and read back.

    This cuts the lineage: later jobs read the files, also after executors are lost.
    """
    return _written(df, run_dir(df.sparkSession, f"{shared_dir(df.sparkSession)}/llm", label))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are deleted when the block ends.

    What the block leaves behind must be stored by then.
    """
    folder = run_dir(spark, f"{shared_dir(spark)}/llm", "scratch")

    def keep(df: DataFrame, label: str) -> DataFrame:
        return _written(df, f"{folder}/{label}")

    try:
        yield keep
    finally:
        remove_own_dir(spark, folder)


def documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Columns of the ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet").select(*columns)
