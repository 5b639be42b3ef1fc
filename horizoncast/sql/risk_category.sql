-- Reference result of the risk_category query, in DuckDB SQL over the input tables.
SELECT forecast_id, probability, CASE WHEN probability IS NULL THEN NULL WHEN probability < 0.2 THEN 'Very unlikely' WHEN probability < 0.4 THEN 'Moderate chance' WHEN probability < 0.6 THEN 'Likely' ELSE 'Very likely' END AS band FROM forecasts
