"""Domain constants shared by every job: column lists, rule bounds, thresholds."""

from __future__ import annotations

# Three-hour Kp slots, three-hour ap slots, and the daily ap, in storage order.
KP_SLOTS = [f"kp{i}" for i in range(1, 9)]
AP_SLOTS = [f"ap{i}" for i in range(1, 9)]
INDEX_MEASURES = KP_SLOTS + AP_SLOTS + ["ap"]

# The 28 whitespace-separated values of one daily index line, in file order.
INDEX_TEXT_COLUMNS = (
    ["yyyy", "mm", "dd", "days", "days_m", "bsr", "db"]
    + KP_SLOTS
    + AP_SLOTS
    + ["ap", "sn", "f107obs", "f107adj", "d"]
)
INDEX_DOUBLE_COLUMNS = set(KP_SLOTS + ["days_m", "f107obs", "f107adj"])

# Header of the archive CSV: the file's own spelling, in file order.
INDEX_CSV_HEADER = (
    ["site_id", "YYYY", "MM", "DD", "days", "days_m", "BSR", "dB"]
    + [f"Kp{i}" for i in range(1, 9)]
    + AP_SLOTS
    + ["Ap", "SN", "F10.7obs", "F10.7adj", "D"]
)

WEATHER_MEASURES = ["cloud_cover_mean", "precipitation_sum", "sunshine_duration"]

SOLAR_BASE = ["vsw", "bz", "density", "pressure"]
SOLAR_LAGGED = ["vsw", "bz", "pressure"]
SOLAR_MEASURES = (
    SOLAR_BASE
    + [f"{c}_lag{k}" for c in SOLAR_LAGGED for k in (1, 2, 3)]
    + ["bz_3d_mean", "bz_7d_min", "vsw_3d_mean", "pressure_3d_max", "vbz", "vbz_neg"]
)

# Fill codes of the hourly solar-wind archive; they mean "missing" in every column.
SOLAR_FILL_CODES = [999.9, 999.99, 9999.0, 99.99]

# Proton mass factor for dynamic pressure in nPa from density (cm^-3) and speed (km/s).
PRESSURE_FACTOR = 1.6726e-6

# Storm definition and forecast horizons.
AP_STORM_THRESHOLD = 15
HORIZONS = [1, 2, 3, 4, 5]
DECISION_THRESHOLD = 0.5
TEST_RATIO = 0.2
SERVING_LOOKBACK_DAYS = 7

# Published risk bands: upper bounds (exclusive) and their labels, lowest first.
RISK_BANDS = [(0.2, "Very unlikely"), (0.4, "Moderate chance"), (0.6, "Likely")]
RISK_BAND_TOP = "Very likely"

# Reference sky site whose weather joins every index series, and the solar probe.
WEATHER_SITE_ID = 2
SOLAR_PROBE_ID = 3

GEOMAGNETIC_SUMMARIES = ["kp_mean", "kp_max"]
GEOMAGNETIC_LAGS = [f"{c}_lag_{k}" for k in (1, 2, 3) for c in GEOMAGNETIC_SUMMARIES]

# Ordered model inputs: slots, weather, same-day summaries, then their lags.
MODEL_INPUTS = KP_SLOTS + AP_SLOTS + WEATHER_MEASURES + GEOMAGNETIC_SUMMARIES + GEOMAGNETIC_LAGS

# Extra inputs of the solar-wind model variant.
AP_LAGS = [f"ap_lag_{k}" for k in (1, 2, 3)]
SOLAR_MODEL_INPUTS = [
    "vsw_lag1", "vsw_lag2", "bz_lag1", "bz_lag2", "pressure_lag1",
    "bz_3d_mean", "bz_7d_min", "vsw_3d_mean", "pressure_3d_max", "vbz_neg",
]

LABELS = [f"label_h{h}" for h in HORIZONS]

# Boosted-tree settings of the per-horizon storm classifiers.
GBT_PARAMS = dict(max_iter=300, max_depth=4, step_size=0.05, subsampling_rate=0.8,
                  feature_subset="0.8", seed=42)

# Range rules of each feature table: (column, inclusive min, inclusive max or None).
INDEX_RULES = [(c, 0.0, 9.0) for c in KP_SLOTS] + [(c, 0.0, 400.0) for c in AP_SLOTS + ["ap"]]
WEATHER_RULES = [("cloud_cover_mean", 0.0, 100.0), ("precipitation_sum", 0.0, None),
                 ("sunshine_duration", 0.0, None)]
SOLAR_RULES = [("vsw", 200.0, 2000.0), ("bz", -100.0, 100.0), ("density", 0.01, 500.0),
               ("pressure", 0.0, 100.0)]
