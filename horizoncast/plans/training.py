"""Feature view, geomagnetic features, training snapshots and serving rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import row_max, row_mean
from horizoncast.operators.joins import feature_view
from horizoncast.operators.splits import check_split, split_by_ratio
from horizoncast.operators.timeseries import horizon_labels, lag_features
from horizoncast.plans.weather import site_weather
from horizoncast.sources.tables import FeatureTable, read_feature_table, write_feature_table

KEYS = ["site_id"]


def index_weather_view(index_daily: DataFrame, weather_daily: DataFrame,
                       weather_site: int = presets.WEATHER_SITE_ID) -> DataFrame:
    """Every index day with the designated sky site's weather of the same date.

    The weather side is one site's daily series, at most one row per calendar
    day, so it is broadcast onto the keyed index table.
    """
    return feature_view(index_daily, site_weather(weather_daily, weather_site),
                        on=["date"], how="left", broadcast_global=True)


def geomagnetic_features(df: DataFrame, *, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Adds ``kp_mean``, ``kp_max`` (skipping null and NaN slots) and 3 lags of each.

    Warm-up rows are kept with null lags.
    """
    out = df.withColumns({"kp_mean": row_mean(presets.KP_SLOTS), "kp_max": row_max(presets.KP_SLOTS)})
    return lag_features(out, presets.GEOMAGNETIC_SUMMARIES, (1, 2, 3), keys=keys, time=time)


def model_inputs(df: DataFrame, inputs: Sequence[str] = presets.MODEL_INPUTS) -> list:
    return [F.col(c).cast("float").alias(c) for c in inputs]


def training_frame(view: DataFrame, *, keys: Sequence[str] = KEYS, test_ratio: float = presets.TEST_RATIO,
                   unknown: str = "zero", extra_inputs: Sequence[str] = ()) -> DataFrame:
    """27 inputs (plus ``extra_inputs``), five horizon labels and a split per row.

    Labels: daily ap at least 15 exactly h rows later; an unknown future is 0
    with ``unknown='zero'``.  Split: the first 80% of each series' rows train.
    """
    feats = geomagnetic_features(view, keys=keys)
    labelled = horizon_labels(feats, "ap", keys=keys, unknown=unknown)
    split = split_by_ratio(labelled, test_ratio, keys=keys)
    return split.select(*keys, "date", *model_inputs(split, [*presets.MODEL_INPUTS, *extra_inputs]),
                        *[F.col(c).cast("int").alias(c) for c in presets.LABELS], "split")


def training_spec(extra_inputs: Sequence[str] = (), version: int = 1,
                  name: str = "training_set") -> FeatureTable:
    cols = ((("site_id", "bigint", "Series id"), ("date", "date", "Feature day"))
            + tuple((c, "float", f"Model input {c}") for c in [*presets.MODEL_INPUTS, *extra_inputs])
            + tuple((c, "int", f"1 if daily ap >= 15 exactly {c[-1]} row(s) later")
                    for c in presets.LABELS)
            + (("split", "string", "train or test"),))
    return FeatureTable(name=name, version=version, keys=("site_id", "date"), time="date",
                        columns=cols, description="Versioned training snapshot")


def write_training_set(spark: SparkSession, frame: DataFrame, root: str,
                       spec: FeatureTable | None = None) -> DataFrame:
    """Write the snapshot as a versioned table and read it back."""
    spec = spec or training_spec()
    write_feature_table(frame, spec, root)
    return read_feature_table(spark, spec, root)


def with_solar(view: DataFrame, solar_daily: DataFrame,
               probe_id: int = presets.SOLAR_PROBE_ID) -> DataFrame:
    """Adds daily ap lags and one probe's solar features, left-joined on date."""
    solar = (solar_daily.where(F.col("probe_id") == probe_id)
             .select("date", *presets.SOLAR_MODEL_INPUTS))
    out = lag_features(view, ["ap"], (1, 2, 3), keys=KEYS, time="date")
    return out.join(F.broadcast(solar), ["date"], "left")


def assemble_signature(df: DataFrame, inputs: Sequence[str] = presets.MODEL_INPUTS) -> list[tuple]:
    """Ordered model inputs with their recorded type names, from the schema."""
    names = {"float": "float32", "double": "float64", "int": "int32", "bigint": "int64",
             "boolean": "bool", "string": "string"}
    types = dict(df.dtypes)
    return [(i + 1, c, names.get(types[c], types[c])) for i, c in enumerate(inputs)]


def check_training_rows(frame: DataFrame, *, keys: Sequence[str] = KEYS) -> None:
    """Fail unless every row has its labels and train precedes test per series."""
    unlabeled = frame.where(F.greatest(*[F.col(c).isNull() for c in presets.LABELS])).limit(1).count()
    if unlabeled:
        raise ValueError("training rows without labels")
    check_split(frame, keys=keys, strict=True)


class ServingResult(NamedTuple):
    rows: DataFrame
    skipped: DataFrame


def serving_features(view: DataFrame, *, keys: Sequence[str] = KEYS,
                     lookback: int = presets.SERVING_LOOKBACK_DAYS) -> ServingResult:
    """Each series' newest feature row, from its full seven-day slice.

    ``as_of`` is the series' newest date; the slice is ``[as_of - 7, as_of)``, so
    the newest day itself is not used.  Features are computed inside the slice;
    a slice of fewer than 7 rows skips the series.
    """
    w = Window.partitionBy(*keys)
    dated = view.withColumn("as_of", F.max("date").over(w))
    sliced = (dated.where((F.col("date") >= F.date_sub("as_of", lookback)) & (F.col("date") < F.col("as_of")))
              .withColumn("n_rows", F.count(F.lit(1)).over(w)))
    full = sliced.where(F.col("n_rows") >= lookback).drop("n_rows")
    feats = geomagnetic_features(full, keys=keys)
    newest = feats.where(F.col("date") == F.date_sub("as_of", 1))
    rows = newest.select(*keys, "date", *model_inputs(newest))
    as_of = view.groupBy(*keys).agg(F.max("date").alias("as_of"))
    counts = sliced.groupBy(*keys).agg(F.max("n_rows").alias("n_rows"))
    skipped = (as_of.join(counts, list(keys), "left")
               .where(F.coalesce("n_rows", F.lit(0)) < lookback)
               .select(*keys, "as_of", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                       F.lit("fewer than 7 rows in the look-back slice").alias("reason")))
    return ServingResult(rows, skipped)
