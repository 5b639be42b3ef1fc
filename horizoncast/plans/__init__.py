"""End-to-end jobs: backfills, daily refreshes, training sets, models, inference."""
