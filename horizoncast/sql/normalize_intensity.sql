-- Reference result of the normalize_intensity query, in DuckDB SQL over the input tables.
WITH v AS (SELECT site_id, CAST(coalesce(aqi, pm25, 50) AS DOUBLE) AS value FROM sites WHERE kind = 'air'),
m AS (SELECT max(value) AS m FROM v)
SELECT site_id, value, CASE WHEN m > 0 THEN sqrt(value / m) ELSE sqrt(0.5) END AS intensity FROM v, m
