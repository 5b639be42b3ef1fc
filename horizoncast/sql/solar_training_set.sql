-- Reference result of the solar_training_set query, in DuckDB SQL over the input tables.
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
dated AS (
  SELECT site_id, file_id, landed_at,
         TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) AS date,
         CAST(kp1 AS DOUBLE) AS kp1, CAST(kp2 AS DOUBLE) AS kp2, CAST(kp3 AS DOUBLE) AS kp3, CAST(kp4 AS DOUBLE) AS kp4, CAST(kp5 AS DOUBLE) AS kp5, CAST(kp6 AS DOUBLE) AS kp6, CAST(kp7 AS DOUBLE) AS kp7, CAST(kp8 AS DOUBLE) AS kp8, CAST(ap1 AS DOUBLE) AS ap1, CAST(ap2 AS DOUBLE) AS ap2, CAST(ap3 AS DOUBLE) AS ap3, CAST(ap4 AS DOUBLE) AS ap4, CAST(ap5 AS DOUBLE) AS ap5, CAST(ap6 AS DOUBLE) AS ap6, CAST(ap7 AS DOUBLE) AS ap7, CAST(ap8 AS DOUBLE) AS ap8, CAST(ap AS DOUBLE) AS ap
  FROM index_records
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, date
                                 ORDER BY landed_at DESC, file_id DESC, kp1 DESC, kp2 DESC, kp3 DESC, kp4 DESC, kp5 DESC, kp6 DESC, kp7 DESC, kp8 DESC, ap1 DESC, ap2 DESC, ap3 DESC, ap4 DESC, ap5 DESC, ap6 DESC, ap7 DESC, ap8 DESC, ap DESC) AS rn
    FROM dated WHERE date IS NOT NULL AND (NOT ((kp1 IS NULL OR lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan')) OR (kp2 IS NULL OR lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan')) OR (kp3 IS NULL OR lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan')) OR (kp4 IS NULL OR lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan')) OR (kp5 IS NULL OR lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan')) OR (kp6 IS NULL OR lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan')) OR (kp7 IS NULL OR lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan')) OR (kp8 IS NULL OR lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan')) OR (ap1 IS NULL OR lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan')) OR (ap2 IS NULL OR lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan')) OR (ap3 IS NULL OR lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan')) OR (ap4 IS NULL OR lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan')) OR (ap5 IS NULL OR lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan')) OR (ap6 IS NULL OR lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan')) OR (ap7 IS NULL OR lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan')) OR (ap8 IS NULL OR lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan')) OR (ap IS NULL OR lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan'))))
  ) WHERE rn = 1
),
index_daily AS (
  SELECT site_id, date, CAST(kp1 AS FLOAT) AS kp1, CAST(kp2 AS FLOAT) AS kp2, CAST(kp3 AS FLOAT) AS kp3, CAST(kp4 AS FLOAT) AS kp4, CAST(kp5 AS FLOAT) AS kp5, CAST(kp6 AS FLOAT) AS kp6, CAST(kp7 AS FLOAT) AS kp7, CAST(kp8 AS FLOAT) AS kp8, CAST(ap1 AS FLOAT) AS ap1, CAST(ap2 AS FLOAT) AS ap2, CAST(ap3 AS FLOAT) AS ap3, CAST(ap4 AS FLOAT) AS ap4, CAST(ap5 AS FLOAT) AS ap5, CAST(ap6 AS FLOAT) AS ap6, CAST(ap7 AS FLOAT) AS ap7, CAST(ap8 AS FLOAT) AS ap8, CAST(ap AS FLOAT) AS ap FROM best
),
steps AS (
  SELECT payload_id, site_id, fetched_at,
         to_timestamp(start_s + i * interval_s) AS ts,
         CAST(floor((start_s + i * interval_s) / 86400) AS INTEGER) AS day_no,
         CAST(cloud_cover_mean[i + 1] AS FLOAT) AS cloud_cover_mean,
         CAST(precipitation_sum[i + 1] AS FLOAT) AS precipitation_sum,
         CAST(sunshine_duration[i + 1] AS FLOAT) AS sunshine_duration
  FROM (SELECT *, unnest(range(0, CAST(floor((end_s - start_s) / interval_s) AS BIGINT))) AS i
        FROM weather_payloads)
),
clean_steps AS (
  SELECT * FROM steps
  WHERE cloud_cover_mean IS NOT NULL AND NOT isnan(cloud_cover_mean)
    AND precipitation_sum IS NOT NULL AND NOT isnan(precipitation_sum)
    AND sunshine_duration IS NOT NULL AND NOT isnan(sunshine_duration)
),
weather_daily AS (
  SELECT site_id, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS date, cloud_cover_mean, precipitation_sum, sunshine_duration
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id, day_no
                                     ORDER BY fetched_at DESC, payload_id DESC,
                                              cloud_cover_mean DESC, precipitation_sum DESC,
                                              sunshine_duration DESC) AS rn
        FROM clean_steps)
  WHERE rn = 1
),
wx2 AS (SELECT date, cloud_cover_mean, precipitation_sum, sunshine_duration FROM weather_daily WHERE site_id = 2),
view AS (SELECT i.*, w.cloud_cover_mean, w.precipitation_sum, w.sunshine_duration, s.vsw_lag1, s.vsw_lag2, s.bz_lag1, s.bz_lag2, s.pressure_lag1, s.bz_3d_mean, s.bz_7d_min, s.vsw_3d_mean, s.pressure_3d_max, s.vbz_neg FROM index_daily i LEFT JOIN wx2 w USING (date) LEFT JOIN (SELECT * FROM solar WHERE probe_id = 3) s USING (date)),
geo0 AS (SELECT *, list_filter([CAST(kp1 AS DOUBLE), CAST(kp2 AS DOUBLE), CAST(kp3 AS DOUBLE), CAST(kp4 AS DOUBLE), CAST(kp5 AS DOUBLE), CAST(kp6 AS DOUBLE), CAST(kp7 AS DOUBLE), CAST(kp8 AS DOUBLE)], lambda x: x IS NOT NULL AND NOT isnan(x)) AS _v FROM view),
geo AS (SELECT * EXCLUDE (_v), CASE WHEN len(_v) > 0 THEN list_sum(_v) / len(_v) END AS kp_mean, list_max(_v) AS kp_max FROM geo0),
feat AS (SELECT *, lag(kp_mean, 1) OVER (PARTITION BY site_id ORDER BY date) AS kp_mean_lag_1, lag(kp_max, 1) OVER (PARTITION BY site_id ORDER BY date) AS kp_max_lag_1, lag(kp_mean, 2) OVER (PARTITION BY site_id ORDER BY date) AS kp_mean_lag_2, lag(kp_max, 2) OVER (PARTITION BY site_id ORDER BY date) AS kp_max_lag_2, lag(kp_mean, 3) OVER (PARTITION BY site_id ORDER BY date) AS kp_mean_lag_3, lag(kp_max, 3) OVER (PARTITION BY site_id ORDER BY date) AS kp_max_lag_3, CAST(lag(ap, 1) OVER (PARTITION BY site_id ORDER BY date) AS FLOAT) AS ap_lag_1, CAST(lag(ap, 2) OVER (PARTITION BY site_id ORDER BY date) AS FLOAT) AS ap_lag_2, CAST(lag(ap, 3) OVER (PARTITION BY site_id ORDER BY date) AS FLOAT) AS ap_lag_3 FROM geo),
lab AS (SELECT *, CASE WHEN lead(ap, 1) OVER (PARTITION BY site_id ORDER BY date) >= 15 THEN 1 ELSE 0 END AS label_h1, CASE WHEN lead(ap, 2) OVER (PARTITION BY site_id ORDER BY date) >= 15 THEN 1 ELSE 0 END AS label_h2, CASE WHEN lead(ap, 3) OVER (PARTITION BY site_id ORDER BY date) >= 15 THEN 1 ELSE 0 END AS label_h3, CASE WHEN lead(ap, 4) OVER (PARTITION BY site_id ORDER BY date) >= 15 THEN 1 ELSE 0 END AS label_h4, CASE WHEN lead(ap, 5) OVER (PARTITION BY site_id ORDER BY date) >= 15 THEN 1 ELSE 0 END AS label_h5,
        CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY date) <= floor(0.8 * count(*) OVER (PARTITION BY site_id)) THEN 'train' ELSE 'test' END AS split FROM feat),
train_rows AS (SELECT site_id, date, CAST(kp1 AS FLOAT) AS kp1, CAST(kp2 AS FLOAT) AS kp2, CAST(kp3 AS FLOAT) AS kp3, CAST(kp4 AS FLOAT) AS kp4, CAST(kp5 AS FLOAT) AS kp5, CAST(kp6 AS FLOAT) AS kp6, CAST(kp7 AS FLOAT) AS kp7, CAST(kp8 AS FLOAT) AS kp8, CAST(ap1 AS FLOAT) AS ap1, CAST(ap2 AS FLOAT) AS ap2, CAST(ap3 AS FLOAT) AS ap3, CAST(ap4 AS FLOAT) AS ap4, CAST(ap5 AS FLOAT) AS ap5, CAST(ap6 AS FLOAT) AS ap6, CAST(ap7 AS FLOAT) AS ap7, CAST(ap8 AS FLOAT) AS ap8, CAST(cloud_cover_mean AS FLOAT) AS cloud_cover_mean, CAST(precipitation_sum AS FLOAT) AS precipitation_sum, CAST(sunshine_duration AS FLOAT) AS sunshine_duration, CAST(kp_mean AS FLOAT) AS kp_mean, CAST(kp_max AS FLOAT) AS kp_max, CAST(kp_mean_lag_1 AS FLOAT) AS kp_mean_lag_1, CAST(kp_max_lag_1 AS FLOAT) AS kp_max_lag_1, CAST(kp_mean_lag_2 AS FLOAT) AS kp_mean_lag_2, CAST(kp_max_lag_2 AS FLOAT) AS kp_max_lag_2, CAST(kp_mean_lag_3 AS FLOAT) AS kp_mean_lag_3, CAST(kp_max_lag_3 AS FLOAT) AS kp_max_lag_3, ap_lag_1, ap_lag_2, ap_lag_3, CAST(vsw_lag1 AS FLOAT) AS vsw_lag1, CAST(vsw_lag2 AS FLOAT) AS vsw_lag2, CAST(bz_lag1 AS FLOAT) AS bz_lag1, CAST(bz_lag2 AS FLOAT) AS bz_lag2, CAST(pressure_lag1 AS FLOAT) AS pressure_lag1, CAST(bz_3d_mean AS FLOAT) AS bz_3d_mean, CAST(bz_7d_min AS FLOAT) AS bz_7d_min, CAST(vsw_3d_mean AS FLOAT) AS vsw_3d_mean, CAST(pressure_3d_max AS FLOAT) AS pressure_3d_max, CAST(vbz_neg AS FLOAT) AS vbz_neg, label_h1, label_h2, label_h3, label_h4, label_h5, split FROM lab)
SELECT * FROM train_rows
