-- Reference result of the clean_hourly_archive query, in DuckDB SQL over the input tables.
WITH zipped AS (
  SELECT request_id, probe_id, requested_at,
         unnest(epoch) AS ts, unnest(v1800) AS vsw, unnest(bz_gsm1800) AS bz,
         unnest(n1800) AS density, unnest(pressure1800) AS pressure
  FROM wind_archive
  WHERE status = 200 AND epoch IS NOT NULL AND v1800 IS NOT NULL AND bz_gsm1800 IS NOT NULL
    AND n1800 IS NOT NULL AND pressure1800 IS NOT NULL
),
nulled AS (
  SELECT request_id, probe_id, requested_at, ts,
         CASE WHEN isnan(vsw) OR vsw IN (CAST(999.9 AS FLOAT), CAST(999.99 AS FLOAT), CAST(9999.0 AS FLOAT), CAST(99.99 AS FLOAT)) THEN NULL ELSE vsw END AS vsw,
         CASE WHEN isnan(bz) OR bz IN (CAST(999.9 AS FLOAT), CAST(999.99 AS FLOAT), CAST(9999.0 AS FLOAT), CAST(99.99 AS FLOAT)) THEN NULL ELSE bz END AS bz,
         CASE WHEN isnan(density) OR density IN (CAST(999.9 AS FLOAT), CAST(999.99 AS FLOAT), CAST(9999.0 AS FLOAT), CAST(99.99 AS FLOAT)) THEN NULL ELSE density END AS density,
         CASE WHEN isnan(pressure) OR pressure IN (CAST(999.9 AS FLOAT), CAST(999.99 AS FLOAT), CAST(9999.0 AS FLOAT), CAST(99.99 AS FLOAT)) THEN NULL ELSE pressure END AS pressure
  FROM zipped
),
hourly AS (
  SELECT probe_id, ts, vsw, bz, density, pressure FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id, ts
                                 ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM nulled) WHERE rn = 1
),
filled AS (
  SELECT probe_id, ts,
    last_value(vsw IGNORE NULLS) OVER w AS vsw, last_value(bz IGNORE NULLS) OVER w AS bz,
    last_value(density IGNORE NULLS) OVER w AS density, last_value(pressure IGNORE NULLS) OVER w AS pressure
  FROM hourly
  WINDOW w AS (PARTITION BY probe_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
daily_means AS (
  SELECT probe_id, CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day_no,
         avg(CAST(vsw AS DOUBLE)) AS vsw, avg(CAST(bz AS DOUBLE)) AS bz,
         avg(CAST(density AS DOUBLE)) AS density, avg(CAST(pressure AS DOUBLE)) AS pressure
  FROM filled GROUP BY 1, 2
),
daily_span AS (
  SELECT probe_id, unnest(range(min(day_no), max(day_no) + 1)) AS day_no FROM daily_means GROUP BY 1
),
daily AS (
  SELECT s.probe_id, DATE '1970-01-01' + CAST(s.day_no AS INTEGER) AS date, m.vsw, m.bz, m.density, m.pressure
  FROM daily_span s LEFT JOIN daily_means m USING (probe_id, day_no)
)
SELECT * FROM daily
