-- Reference result of the upsert_predictions query, in DuckDB SQL over the input tables.
WITH history AS (
  SELECT site_id, target_ts, horizon_days, issued_on, probability, model_version, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, target_ts, horizon_days
                                 ORDER BY written_at DESC, forecast_id DESC) AS rn
    FROM forecasts WHERE probability IS NOT NULL) WHERE rn = 1
)
SELECT * FROM history
