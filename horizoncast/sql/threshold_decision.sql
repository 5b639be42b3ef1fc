-- Reference result of the threshold_decision query, in DuckDB SQL over the input tables.
SELECT forecast_id, probability, CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5 THEN 1 ELSE 0 END AS decision FROM forecasts
