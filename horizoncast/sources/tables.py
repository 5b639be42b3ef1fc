"""Versioned, keyed feature tables stored as period-partitioned Parquet.

A table is ``<root>/<name>_v<version>``.  Every write adds a folder under ``data``,
partitioned by ``period`` (the month of the event time), and then a numbered manifest
under ``manifests`` that names the folder of each period.  ``upsert`` replaces rows by
primary key and writes only the periods a batch touches; the new manifest shares all
others.  Nothing is overwritten: a DataFrame read before keeps reading its own state,
and a job that dies leaves the last manifest as it was.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from horizoncast.operators.clean import latest_per_key
from horizoncast.session import list_names, run_dir, write_text

PERIOD = "period"


@dataclass(frozen=True)
class FeatureTable:
    """Declaration of one feature table version."""

    name: str
    version: int
    keys: tuple[str, ...]
    time: str
    columns: tuple[tuple[str, str, str], ...]  # (name, Spark type, description)
    description: str = ""
    extra: Mapping[str, str] = field(default_factory=dict)

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.name}_v{self.version}"

    @property
    def names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    def schema(self) -> StructType:
        return StructType([StructField(c, _type(t), True, {"comment": d})
                           for c, t, d in self.columns])


def _type(name: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(name)


def conform(df: DataFrame, spec: FeatureTable) -> DataFrame:
    """Select the declared columns in order, failing on absent or mistyped ones."""
    have = dict(df.dtypes)
    problems = [f"{c} ({have.get(c, 'absent')} != {t})" for c, t, _ in spec.columns
                if have.get(c) != _type(t).simpleString()]
    if problems:
        raise ValueError(f"{spec.name} v{spec.version}: schema mismatch: {', '.join(problems)}")
    return df.select(*[F.col(c).alias(c, metadata={"comment": d}) for c, _, d in spec.columns])


def _with_period(df: DataFrame, spec: FeatureTable) -> DataFrame:
    return df.withColumn(PERIOD, F.date_format(F.col(spec.time), "yyyy-MM"))


def snapshot_manifest(spark: SparkSession, path: str) -> str | None:
    """The newest manifest of a table's path, which names the state it is in; None for a new table."""
    numbers = [n for n in list_names(spark, f"{path}/manifests") if n.endswith(".json")]
    return f"{path}/manifests/{max(numbers)}" if numbers else None


def _periods(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each period by the newest manifest; empty for a new table."""
    manifest = snapshot_manifest(spark, path)
    return json.loads(spark.read.text(manifest, wholetext=True).first()[0]) if manifest else {}


def _add_snapshot(df: DataFrame, spec: FeatureTable, path: str, shared: Mapping[str, str]) -> None:
    """Write ``df`` to a new folder and a manifest of its periods and the ``shared`` ones."""
    spark = df.sparkSession
    folder = run_dir(spark, f"{path}/data", "write")
    # Dealt by period at run time: small periods share a task, one beyond the advisory partition size is split.
    df.hint("rebalance", F.col(PERIOD)).write.partitionBy(PERIOD).parquet(folder)
    new = {n.split("=", 1)[1]: folder for n in list_names(spark, folder) if n.startswith(f"{PERIOD}=")}
    number = len(list_names(spark, f"{path}/manifests")) + 1
    write_text(spark, f"{path}/manifests/{number:08d}.json", json.dumps({**shared, **new}))


def _read_periods(spark: SparkSession, spec: FeatureTable, folders: Mapping[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], spec.schema())
    return spark.read.schema(spec.schema()).parquet(*(f"{f}/{PERIOD}={p}" for p, f in sorted(folders.items())))


def write_feature_table(df: DataFrame, spec: FeatureTable, root: str) -> str:
    """Write a table version anew, in place of all its rows; returns its path."""
    path = spec.path(root)
    _add_snapshot(_with_period(conform(df, spec), spec), spec, path, {})
    return path


def read_feature_table(spark: SparkSession, spec: FeatureTable, root: str,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """The table as it is now: the chosen columns, or all declared ones."""
    return _read_periods(spark, spec, _periods(spark, spec.path(root))).select(*(columns or spec.names))


def column_descriptions(spark: SparkSession, spec: FeatureTable, root: str) -> dict[str, str]:
    """Descriptions stored with the written columns."""
    return {f.name: f.metadata.get("comment", "")
            for f in read_feature_table(spark, spec, root).schema.fields}


def upsert(spark: SparkSession, spec: FeatureTable, root: str, batch: DataFrame,
           order: Sequence[str] | None = None, greatest: bool = False) -> str:
    """Insert or replace ``batch`` rows by primary key; idempotent.

    Without ``order`` a batch row replaces the stored row of its key, and the
    batch must hold at most one row per key.  With ``order`` (columns of the
    table) the row with the greatest order tuple wins among stored and batch rows,
    so the result does not depend on how rows are split into batches.  With ``greatest``
    every column takes its greatest value by itself: columns that are structs led by what
    orders them are merged independently.  Only the periods present in the batch are
    read, merged and rewritten.
    """
    path = spec.path(root)
    batch = _with_period(conform(batch, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _upsert(spark, spec, path, batch, order, greatest)
    finally:
        batch.unpersist()


def _upsert(spark: SparkSession, spec: FeatureTable, path: str, batch: DataFrame,
            order: Sequence[str] | None, greatest: bool) -> str:
    # The touched periods are months, bounded by the batch's time span.
    touched = {r[0] for r in batch.select(PERIOD).distinct().collect()}
    if not touched:
        return path
    folders = _periods(spark, path)
    stored = _with_period(_read_periods(spark, spec, {p: f for p, f in folders.items() if p in touched}), spec)
    both = stored.select(*spec.names, PERIOD).unionByName(batch.select(*spec.names, PERIOD))
    if greatest:
        merged = both.groupBy(*spec.keys).agg(*[F.max(c).alias(c) for c in [*spec.names, PERIOD] if c not in spec.keys])
    elif order:
        merged = latest_per_key(both, list(spec.keys), list(order),
                                columns=[c for c in [*spec.names, PERIOD] if c not in spec.keys])
    else:
        kept = stored.join(batch.select(*spec.keys), list(spec.keys), "left_anti")
        merged = kept.unionByName(batch.select(*spec.names, PERIOD))
    _add_snapshot(merged, spec, path, folders)
    return path
