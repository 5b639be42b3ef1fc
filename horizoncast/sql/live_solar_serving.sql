-- Reference result of the live_solar_serving query, in DuckDB SQL over the input tables.
WITH docs AS (
  SELECT doc_id, probe_id, kind, fetched_at, json_transform(body, '[["VARCHAR"]]') AS a FROM wind_feed_docs
),
newest_docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id, kind ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM docs)
  WHERE rn = 1
),
feed_rows AS (SELECT doc_id, probe_id, kind, a[1] AS h, unnest(a[2:]) AS r FROM newest_docs),
plasma AS (
  SELECT probe_id, r[list_position(h, 'time_tag')] AS time_tag,
         TRY_CAST(r[list_position(h, 'density')] AS DOUBLE) AS density,
         TRY_CAST(r[list_position(h, 'speed')] AS DOUBLE) AS speed,
         TRY_CAST(r[list_position(h, 'temperature')] AS DOUBLE) AS temperature
  FROM feed_rows WHERE kind = 'plasma'
),
mag AS (
  SELECT probe_id, r[list_position(h, 'time_tag')] AS time_tag,
         TRY_CAST(r[list_position(h, 'bz_gsm')] AS DOUBLE) AS bz_gsm
  FROM feed_rows WHERE kind = 'mag'
),
joined AS (
  SELECT p.probe_id, strptime(p.time_tag, '%Y-%m-%d %H:%M:%S.%g') AS ts, p.density, p.speed, p.temperature, m.bz_gsm
  FROM plasma p JOIN mag m USING (probe_id, time_tag)
),
ffilled AS (
  SELECT probe_id, ts,
    last_value(density IGNORE NULLS) OVER w AS density, last_value(speed IGNORE NULLS) OVER w AS speed,
    last_value(temperature IGNORE NULLS) OVER w AS temperature, last_value(bz_gsm IGNORE NULLS) OVER w AS bz_gsm
  FROM joined
  WINDOW w AS (PARTITION BY probe_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
live AS (
  SELECT probe_id, ts, CAST(density AS FLOAT) AS density, CAST(speed AS FLOAT) AS vsw, CAST(bz_gsm AS FLOAT) AS bz,
         1.6726e-6 * CAST(CAST(density AS FLOAT) AS DOUBLE) * CAST(CAST(speed AS FLOAT) AS DOUBLE) * CAST(CAST(speed AS FLOAT) AS DOUBLE) AS pressure
  FROM ffilled
  WHERE density IS NOT NULL AND speed IS NOT NULL AND temperature IS NOT NULL AND bz_gsm IS NOT NULL
),
daily_means AS (
  SELECT probe_id, CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day_no,
         avg(CAST(vsw AS DOUBLE)) AS vsw, avg(CAST(bz AS DOUBLE)) AS bz,
         avg(CAST(density AS DOUBLE)) AS density, avg(CAST(pressure AS DOUBLE)) AS pressure
  FROM live GROUP BY 1, 2
),
daily_span AS (
  SELECT probe_id, unnest(range(min(day_no), max(day_no) + 1)) AS day_no FROM daily_means GROUP BY 1
),
daily AS (
  SELECT s.probe_id, DATE '1970-01-01' + CAST(s.day_no AS INTEGER) AS date, m.vsw, m.bz, m.density, m.pressure
  FROM daily_span s LEFT JOIN daily_means m USING (probe_id, day_no)
),
feats AS (
  SELECT probe_id, date, vsw, bz, density, pressure,
    lag(vsw, 1) OVER (PARTITION BY probe_id ORDER BY date) AS vsw_lag1,
    lag(vsw, 2) OVER (PARTITION BY probe_id ORDER BY date) AS vsw_lag2,
    lag(vsw, 3) OVER (PARTITION BY probe_id ORDER BY date) AS vsw_lag3,
    lag(bz, 1) OVER (PARTITION BY probe_id ORDER BY date) AS bz_lag1,
    lag(bz, 2) OVER (PARTITION BY probe_id ORDER BY date) AS bz_lag2,
    lag(bz, 3) OVER (PARTITION BY probe_id ORDER BY date) AS bz_lag3,
    lag(pressure, 1) OVER (PARTITION BY probe_id ORDER BY date) AS pressure_lag1,
    lag(pressure, 2) OVER (PARTITION BY probe_id ORDER BY date) AS pressure_lag2,
    lag(pressure, 3) OVER (PARTITION BY probe_id ORDER BY date) AS pressure_lag3,
    CASE WHEN count(bz) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(bz) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS bz_3d_mean,
    CASE WHEN count(bz) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN min(bz) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS bz_7d_min,
    CASE WHEN count(vsw) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(vsw) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS vsw_3d_mean,
    CASE WHEN count(pressure) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(pressure) OVER (PARTITION BY probe_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS pressure_3d_max,
    vsw * bz AS vbz,
    CASE WHEN bz < 0 THEN vsw * bz WHEN bz IS NOT NULL AND vsw IS NOT NULL THEN 0.0 END AS vbz_neg
  FROM daily
),
solar AS (
  SELECT probe_id, date, CAST(vsw AS FLOAT) AS vsw, CAST(bz AS FLOAT) AS bz, CAST(density AS FLOAT) AS density, CAST(pressure AS FLOAT) AS pressure, CAST(vsw_lag1 AS FLOAT) AS vsw_lag1, CAST(vsw_lag2 AS FLOAT) AS vsw_lag2, CAST(vsw_lag3 AS FLOAT) AS vsw_lag3, CAST(bz_lag1 AS FLOAT) AS bz_lag1, CAST(bz_lag2 AS FLOAT) AS bz_lag2, CAST(bz_lag3 AS FLOAT) AS bz_lag3, CAST(pressure_lag1 AS FLOAT) AS pressure_lag1, CAST(pressure_lag2 AS FLOAT) AS pressure_lag2, CAST(pressure_lag3 AS FLOAT) AS pressure_lag3, CAST(bz_3d_mean AS FLOAT) AS bz_3d_mean, CAST(bz_7d_min AS FLOAT) AS bz_7d_min, CAST(vsw_3d_mean AS FLOAT) AS vsw_3d_mean, CAST(pressure_3d_max AS FLOAT) AS pressure_3d_max, CAST(vbz AS FLOAT) AS vbz, CAST(vbz_neg AS FLOAT) AS vbz_neg
  FROM feats
  WHERE vsw IS NOT NULL AND bz IS NOT NULL AND density IS NOT NULL AND pressure IS NOT NULL AND vsw_lag1 IS NOT NULL AND vsw_lag2 IS NOT NULL AND vsw_lag3 IS NOT NULL AND bz_lag1 IS NOT NULL AND bz_lag2 IS NOT NULL AND bz_lag3 IS NOT NULL AND pressure_lag1 IS NOT NULL AND pressure_lag2 IS NOT NULL AND pressure_lag3 IS NOT NULL AND bz_3d_mean IS NOT NULL AND bz_7d_min IS NOT NULL AND vsw_3d_mean IS NOT NULL AND pressure_3d_max IS NOT NULL AND vbz IS NOT NULL AND vbz_neg IS NOT NULL
),
run AS (SELECT probe_id, CAST(floor(epoch(max(ts)) / 86400) AS INTEGER) AS day_no FROM live GROUP BY probe_id)
SELECT s.* FROM solar s JOIN run r ON r.probe_id = s.probe_id AND s.date = DATE '1970-01-01' + r.day_no
