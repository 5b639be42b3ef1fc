"""Daily index archive as CSV with a header: export and schema-checked read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField,
                               StructType)

from horizoncast import presets

# Storage names of the CSV columns, in header order.
CSV_COLUMNS = ["site_id"] + presets.INDEX_TEXT_COLUMNS
REQUIRED = ["YYYY", "MM", "DD"] + [f"Kp{i}" for i in range(1, 9)] + presets.AP_SLOTS + ["Ap"]


def csv_schema() -> StructType:
    """Explicit schema of the archive CSV, fields named as in the header."""
    fields = []
    for header, name in zip(presets.INDEX_CSV_HEADER, CSV_COLUMNS):
        if name == "site_id":
            t = LongType()
        elif name in presets.INDEX_DOUBLE_COLUMNS:
            t = DoubleType()
        else:
            t = IntegerType()
        fields.append(StructField(header, t, True))
    return StructType(fields)


def export_index_csv(records: DataFrame, path: str) -> None:
    """Write index rows as a CSV folder with a header, replacing earlier output.

    NaN cells are written empty, like nulls.
    """
    types = dict(records.dtypes)
    cols = []
    for header, name in zip(presets.INDEX_CSV_HEADER, CSV_COLUMNS):
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(header))
    (records.select(*cols).write.mode("overwrite")
     .option("header", True).option("nullValue", "").csv(path))


def missing_required(header: Sequence[str], required: Sequence[str] = REQUIRED) -> list[str]:
    """Required columns absent from a header, compared without regard to case."""
    have = {h.strip().lower() for h in header}
    return [r for r in required if r.lower() not in have]


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read archive CSV files under the explicit schema, ignoring leading blanks.

    Raises ``ValueError`` naming the required columns that the header of any file lacks.
    Empty cells are null.  Result columns use the lower-case storage names.
    """
    # Header lines are those that start with a name.  The files of a delivery share a few distinct ones.
    headers = spark.read.text(path).where(F.col("value").rlike('^[ \\t"]*[A-Za-z]')).distinct().collect()
    absent = sorted({c for h in headers for c in missing_required(h.value.replace('"', "").split(","))})
    if absent:
        raise ValueError(f"index CSV at {path} lacks required columns: {', '.join(absent)}")
    df = (spark.read.schema(csv_schema())
          .option("header", True)
          .option("enforceSchema", False)
          .option("ignoreLeadingWhiteSpace", True)
          .option("ignoreTrailingWhiteSpace", True)
          .option("nullValue", "")
          .option("mode", "FAILFAST")
          .csv(path))
    return df.toDF(*CSV_COLUMNS)
