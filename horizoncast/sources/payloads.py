"""Array-shaped source payloads expanded into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast import presets


def expand_interval_series(payloads: DataFrame, measures: Sequence[str] = presets.WEATHER_MEASURES,
                           *, carry: Sequence[str] = ("payload_id", "site_id", "fetched_at"),
                           start: str = "start_s", end: str = "end_s",
                           interval: str = "interval_s") -> DataFrame:
    """One row per time step ``start + i * interval`` over ``[start, end)``.

    Element ``i`` of every measure array goes to step ``i``; steps where any
    measure is null or NaN are dropped; measures are cast to float.
    """
    n = F.ceil((F.col(end) - F.col(start)) / F.col(interval))
    zipped = F.arrays_zip(*[F.col(m) for m in measures])
    exploded = payloads.select(*carry, start, interval, n.alias("_n"),
                               F.posexplode(zipped).alias("_i", "_v"))
    out = exploded.where(F.col("_i") < F.col("_n")).select(
        *carry,
        F.timestamp_seconds(F.col(start) + F.col("_i") * F.col(interval)).alias("ts"),
        *[F.col(f"_v.{m}").cast("float").alias(m) for m in measures])
    keep = None
    for m in measures:
        ok = F.col(m).isNotNull() & ~F.isnan(m)
        keep = ok if keep is None else keep & ok
    return out.where(keep)


# Archive array columns and the names they take as hourly rows.
WIND_ARRAYS = {"v1800": "vsw", "bz_gsm1800": "bz", "n1800": "density", "pressure1800": "pressure"}


def zip_column_arrays(responses: DataFrame, *, time_array: str = "epoch",
                      arrays: dict[str, str] | None = None,
                      carry: Sequence[str] = ("request_id", "probe_id", "requested_at"),
                      status: str | None = "status") -> DataFrame:
    """Parallel arrays of successful responses as one row per position.

    Only rows with HTTP status 200 (when ``status`` is given) and all arrays
    present count.  Values are kept as stored, fill codes included.
    """
    arrays = arrays or WIND_ARRAYS
    cols = [time_array, *arrays]
    ok = None
    for c in cols:
        present = F.col(c).isNotNull()
        ok = present if ok is None else ok & present
    if status:
        ok = ok & (F.col(status) == 200)
    zipped = F.arrays_zip(*[F.col(c) for c in cols])
    rows = responses.where(ok).select(*carry, F.explode(zipped).alias("_v"))
    return rows.select(*carry, F.col(f"_v.{time_array}").alias("ts"),
                       *[F.col(f"_v.{src}").cast("float").alias(dst) for src, dst in arrays.items()])


def read_header_array_json(docs: DataFrame, *, body: str = "body",
                           carry: Sequence[str] = ("doc_id", "probe_id", "kind")) -> DataFrame:
    """JSON arrays of arrays, header first, as one row per data element.

    ``cells`` maps each header name to the cell at the same position (a string,
    or null for a JSON null); ``row_no`` counts data rows from 1.
    """
    parsed = docs.select(*carry, F.from_json(body, "array<array<string>>").alias("_a"))
    header = F.get("_a", 0)
    data = F.slice("_a", 2, F.greatest(F.size("_a") - 1, F.lit(0)))
    # Build each row's map before exploding, so the parsed document is not
    # copied into every output row.
    maps = F.transform(data, lambda row: F.map_from_arrays(
        header, F.transform(header, lambda _name, i: F.try_element_at(row, (i + 1).cast("int")))))
    rows = parsed.select(*carry, F.posexplode(maps).alias("_pos", "cells"))
    return rows.select(*carry, (F.col("_pos") + 1).cast("int").alias("row_no"), "cells")
