"""Session helpers: shared working folder, file-system calls, table paths."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is always read from the
    session.  Only when it is unset (a local session) is a fresh folder made and
    given to the Spark context, so that ``checkpoint()`` and written tables have a
    home.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="horizoncast-"))
    return (path or sc.getCheckpointDir()).rstrip("/")


def warehouse(spark: SparkSession, source: str) -> str:
    """Folder for the feature tables derived from one source folder.

    Tables built from different inputs never overwrite each other, and a rerun
    over the same input replaces its own tables.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/horizoncast/{tag}"


def run_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """A new, unique folder under ``parent`` for one run's scratch files."""
    return f"{parent}/_{prefix}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, jpath = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; fails if it exists."""
    fs, jpath = _path(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def write_report(df: DataFrame, parent: str, name: str) -> str:
    """Store a job's report in a new folder under ``<parent>/reports/<name>``; returns its path."""
    path = run_dir(df.sparkSession, f"{parent}/reports/{name}", "run")
    df.write.parquet(path)
    return path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run."""
    fs, jpath = _path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
