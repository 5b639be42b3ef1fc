-- Reference result of the align_to_spine query, in DuckDB SQL over the input tables.
WITH dated AS (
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
span AS (SELECT site_id, min(date) AS lo, max(date) AS hi FROM index_daily GROUP BY site_id)
SELECT s.site_id, w.date, w.cloud_cover_mean, w.precipitation_sum, w.sunshine_duration
FROM span s JOIN (SELECT * FROM weather_daily WHERE site_id = 2) w ON w.date BETWEEN s.lo AND s.hi
