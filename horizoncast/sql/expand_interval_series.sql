-- Reference result of the expand_interval_series query, in DuckDB SQL over the input tables.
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
SELECT payload_id, ts, site_id, fetched_at, cloud_cover_mean, precipitation_sum, sunshine_duration FROM clean_steps
