"""Column expressions: pure functions from ``Column`` to ``Column``."""

from horizoncast.functions.dates import (
    date_from_parts, epoch_days_to_date, parse_utc, utc_date, utc_midnight,
)
from horizoncast.functions.values import (
    coupling_terms, dynamic_pressure, format_percent, horizon_label, is_missing,
    risk_band, row_max, row_mean, threshold_decision, valid_value,
)
