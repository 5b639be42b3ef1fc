"""Row-wise value expressions: missing-value tests, slot summaries, physics, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from horizoncast import presets


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a value is null or NaN (Spark treats NaN as a number otherwise)."""
    c = _c(c)
    return c.isNull() | F.isnan(c)


def valid_value(c) -> Column:
    """True when a value is present, not NaN and not negative (-1 marks missing)."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def _present_array(cols: Sequence[str]) -> Column:
    arr = F.array(*[_c(c).cast("double") for c in cols])
    return F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x))


def row_mean(cols: Sequence[str]) -> Column:
    """Mean across columns, skipping null and NaN; null when none is present."""
    a = _present_array(cols)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) > 0, total / F.size(a))


def row_max(cols: Sequence[str]) -> Column:
    """Greatest value across columns, skipping null and NaN."""
    return F.array_max(_present_array(cols))


def dynamic_pressure(density, speed) -> Column:
    """Solar-wind dynamic pressure in nPa; null if either input is null."""
    d, v = _c(density).cast("double"), _c(speed).cast("double")
    return F.lit(presets.PRESSURE_FACTOR) * d * v * v


def coupling_terms(vsw, bz) -> tuple[Column, Column]:
    """(vsw * bz, its southward-only part); a null bz never becomes 0."""
    v, b = _c(vsw).cast("double"), _c(bz).cast("double")
    vbz = v * b
    vbz_neg = F.when(b < 0, v * b).when(b.isNotNull() & v.isNotNull(), F.lit(0.0))
    return vbz, vbz_neg


def threshold_decision(p, threshold=None) -> Column:
    """1 when the probability reaches the threshold (0.5 unless given), else 0."""
    t = F.lit(presets.DECISION_THRESHOLD) if threshold is None else F.coalesce(
        _c(threshold).cast("double"), F.lit(presets.DECISION_THRESHOLD))
    p = _c(p)
    return F.when(p.isNotNull(), (p >= t).cast("int"))


def risk_band(p) -> Column:
    """Published risk band of a probability; null stays null."""
    p = _c(p)
    expr = None
    for upper, label in presets.RISK_BANDS:
        expr = F.when(p < upper, label) if expr is None else expr.when(p < upper, label)
    return expr.when(p.isNotNull(), presets.RISK_BAND_TOP)


def horizon_label(h) -> Column:
    return F.concat(F.lit("+"), _c(h).cast("string"), F.lit("d"))


def format_percent(p) -> Column:
    """Probability as a percentage, rounded half away from zero to one decimal."""
    return F.round(_c(p) * 100.0, 1)
