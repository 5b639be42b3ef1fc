-- Reference result of the expect_between query, in DuckDB SQL over the input tables.
WITH steps AS (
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
)
SELECT 'index_records' AS table_name, 'kp1' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp1 IS NULL OR lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp1 IS NULL OR lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan')) AND (kp1 < 0 OR kp1 > 9)) AS n_unexpected, count_if(NOT (kp1 IS NULL OR lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan')) AND (kp1 < 0 OR kp1 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp2' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp2 IS NULL OR lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp2 IS NULL OR lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan')) AND (kp2 < 0 OR kp2 > 9)) AS n_unexpected, count_if(NOT (kp2 IS NULL OR lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan')) AND (kp2 < 0 OR kp2 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp3' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp3 IS NULL OR lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp3 IS NULL OR lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan')) AND (kp3 < 0 OR kp3 > 9)) AS n_unexpected, count_if(NOT (kp3 IS NULL OR lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan')) AND (kp3 < 0 OR kp3 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp4' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp4 IS NULL OR lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp4 IS NULL OR lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan')) AND (kp4 < 0 OR kp4 > 9)) AS n_unexpected, count_if(NOT (kp4 IS NULL OR lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan')) AND (kp4 < 0 OR kp4 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp5' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp5 IS NULL OR lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp5 IS NULL OR lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan')) AND (kp5 < 0 OR kp5 > 9)) AS n_unexpected, count_if(NOT (kp5 IS NULL OR lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan')) AND (kp5 < 0 OR kp5 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp6' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp6 IS NULL OR lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp6 IS NULL OR lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan')) AND (kp6 < 0 OR kp6 > 9)) AS n_unexpected, count_if(NOT (kp6 IS NULL OR lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan')) AND (kp6 < 0 OR kp6 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp7' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp7 IS NULL OR lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp7 IS NULL OR lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan')) AND (kp7 < 0 OR kp7 > 9)) AS n_unexpected, count_if(NOT (kp7 IS NULL OR lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan')) AND (kp7 < 0 OR kp7 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'kp8' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(9.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((kp8 IS NULL OR lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (kp8 IS NULL OR lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan')) AND (kp8 < 0 OR kp8 > 9)) AS n_unexpected, count_if(NOT (kp8 IS NULL OR lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan')) AND (kp8 < 0 OR kp8 > 9)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap1' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap1 IS NULL OR lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap1 IS NULL OR lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan')) AND (ap1 < 0 OR ap1 > 400)) AS n_unexpected, count_if(NOT (ap1 IS NULL OR lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan')) AND (ap1 < 0 OR ap1 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap2' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap2 IS NULL OR lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap2 IS NULL OR lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan')) AND (ap2 < 0 OR ap2 > 400)) AS n_unexpected, count_if(NOT (ap2 IS NULL OR lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan')) AND (ap2 < 0 OR ap2 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap3' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap3 IS NULL OR lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap3 IS NULL OR lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan')) AND (ap3 < 0 OR ap3 > 400)) AS n_unexpected, count_if(NOT (ap3 IS NULL OR lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan')) AND (ap3 < 0 OR ap3 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap4' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap4 IS NULL OR lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap4 IS NULL OR lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan')) AND (ap4 < 0 OR ap4 > 400)) AS n_unexpected, count_if(NOT (ap4 IS NULL OR lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan')) AND (ap4 < 0 OR ap4 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap5' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap5 IS NULL OR lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap5 IS NULL OR lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan')) AND (ap5 < 0 OR ap5 > 400)) AS n_unexpected, count_if(NOT (ap5 IS NULL OR lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan')) AND (ap5 < 0 OR ap5 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap6' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap6 IS NULL OR lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap6 IS NULL OR lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan')) AND (ap6 < 0 OR ap6 > 400)) AS n_unexpected, count_if(NOT (ap6 IS NULL OR lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan')) AND (ap6 < 0 OR ap6 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap7' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap7 IS NULL OR lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap7 IS NULL OR lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan')) AND (ap7 < 0 OR ap7 > 400)) AS n_unexpected, count_if(NOT (ap7 IS NULL OR lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan')) AND (ap7 < 0 OR ap7 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap8' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap8 IS NULL OR lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap8 IS NULL OR lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan')) AND (ap8 < 0 OR ap8 > 400)) AS n_unexpected, count_if(NOT (ap8 IS NULL OR lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan')) AND (ap8 < 0 OR ap8 > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'index_records' AS table_name, 'ap' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(400.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((ap IS NULL OR lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (ap IS NULL OR lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan')) AND (ap < 0 OR ap > 400)) AS n_unexpected, count_if(NOT (ap IS NULL OR lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan')) AND (ap < 0 OR ap > 400)) = 0 AS success FROM index_records
UNION ALL SELECT 'expand_interval_series' AS table_name, 'cloud_cover_mean' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(100.0 AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((cloud_cover_mean IS NULL OR lower(CAST(cloud_cover_mean AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (cloud_cover_mean IS NULL OR lower(CAST(cloud_cover_mean AS VARCHAR)) IN ('nan', '-nan')) AND (cloud_cover_mean < 0 OR cloud_cover_mean > 100)) AS n_unexpected, count_if(NOT (cloud_cover_mean IS NULL OR lower(CAST(cloud_cover_mean AS VARCHAR)) IN ('nan', '-nan')) AND (cloud_cover_mean < 0 OR cloud_cover_mean > 100)) = 0 AS success FROM clean_steps
UNION ALL SELECT 'expand_interval_series' AS table_name, 'precipitation_sum' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((precipitation_sum IS NULL OR lower(CAST(precipitation_sum AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (precipitation_sum IS NULL OR lower(CAST(precipitation_sum AS VARCHAR)) IN ('nan', '-nan')) AND (precipitation_sum < 0)) AS n_unexpected, count_if(NOT (precipitation_sum IS NULL OR lower(CAST(precipitation_sum AS VARCHAR)) IN ('nan', '-nan')) AND (precipitation_sum < 0)) = 0 AS success FROM clean_steps
UNION ALL SELECT 'expand_interval_series' AS table_name, 'sunshine_duration' AS column_name, CAST(0.0 AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, count(*) AS n_rows, count_if((sunshine_duration IS NULL OR lower(CAST(sunshine_duration AS VARCHAR)) IN ('nan', '-nan'))) AS n_missing, count_if(NOT (sunshine_duration IS NULL OR lower(CAST(sunshine_duration AS VARCHAR)) IN ('nan', '-nan')) AND (sunshine_duration < 0)) AS n_unexpected, count_if(NOT (sunshine_duration IS NULL OR lower(CAST(sunshine_duration AS VARCHAR)) IN ('nan', '-nan')) AND (sunshine_duration < 0)) = 0 AS success FROM clean_steps
