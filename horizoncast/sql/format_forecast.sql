-- Reference result of the format_forecast query, in DuckDB SQL over the input tables.
SELECT forecast_id, '+' || CAST(horizon_days AS VARCHAR) || 'd' AS horizon_label, round(probability * 100, 1) AS percent, strftime(CAST(timezone('UTC', target_ts) AS DATE), '%Y-%m-%d') AS target_day FROM forecasts
