-- Reference result of the export_predictions_json query, in DuckDB SQL over the input tables.
WITH history AS (
  SELECT site_id, target_ts, horizon_days, issued_on, probability, model_version, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, target_ts, horizon_days
                                 ORDER BY written_at DESC, forecast_id DESC) AS rn
    FROM forecasts WHERE probability IS NOT NULL) WHERE rn = 1
),
newest AS (SELECT site_id, max(issued_on) AS run FROM history GROUP BY site_id),
run_rows AS (SELECT h.* FROM history h JOIN newest n ON n.site_id = h.site_id AND h.issued_on = n.run)
SELECT site_id, CAST(count(*) AS INTEGER) AS n_records,
       CAST(to_json(list({'timestamp': epoch_ms(target_ts), 'horizon_days': horizon_days,
                          'probability': round(probability, 10)} ORDER BY horizon_days, target_ts)) AS VARCHAR) AS records
FROM run_rows GROUP BY site_id
