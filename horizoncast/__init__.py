"""horizoncast: time-series feature engineering and multi-horizon storm forecasting on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that takes its entity
keys explicitly, so one code path serves a single global series or millions of
keyed series.  Sub-packages:

* ``functions``  column expressions (dates, solar-wind physics, forecast labels)
* ``operators``  cleaning, windows, joins, splits, quality checks, metrics
* ``sources``    landed-file readers, feature tables, upserts and exports
* ``plans``      end-to-end jobs (backfills, refreshes, training, inference)
* ``streaming``  incremental ingest of landed nowcast files
"""

__version__ = "0.1.0"
