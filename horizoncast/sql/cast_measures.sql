-- Reference result of the cast_measures query, in DuckDB SQL over the input tables.
WITH dated AS (
  SELECT site_id, file_id, landed_at,
         TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) AS date,
         CAST(kp1 AS DOUBLE) AS kp1, CAST(kp2 AS DOUBLE) AS kp2, CAST(kp3 AS DOUBLE) AS kp3, CAST(kp4 AS DOUBLE) AS kp4, CAST(kp5 AS DOUBLE) AS kp5, CAST(kp6 AS DOUBLE) AS kp6, CAST(kp7 AS DOUBLE) AS kp7, CAST(kp8 AS DOUBLE) AS kp8, CAST(ap1 AS DOUBLE) AS ap1, CAST(ap2 AS DOUBLE) AS ap2, CAST(ap3 AS DOUBLE) AS ap3, CAST(ap4 AS DOUBLE) AS ap4, CAST(ap5 AS DOUBLE) AS ap5, CAST(ap6 AS DOUBLE) AS ap6, CAST(ap7 AS DOUBLE) AS ap7, CAST(ap8 AS DOUBLE) AS ap8, CAST(ap AS DOUBLE) AS ap
  FROM index_records
)
SELECT site_id, date, CAST(kp1 AS FLOAT) AS kp1, CAST(kp2 AS FLOAT) AS kp2, CAST(kp3 AS FLOAT) AS kp3, CAST(kp4 AS FLOAT) AS kp4, CAST(kp5 AS FLOAT) AS kp5, CAST(kp6 AS FLOAT) AS kp6, CAST(kp7 AS FLOAT) AS kp7, CAST(kp8 AS FLOAT) AS kp8, CAST(ap1 AS FLOAT) AS ap1, CAST(ap2 AS FLOAT) AS ap2, CAST(ap3 AS FLOAT) AS ap3, CAST(ap4 AS FLOAT) AS ap4, CAST(ap5 AS FLOAT) AS ap5, CAST(ap6 AS FLOAT) AS ap6, CAST(ap7 AS FLOAT) AS ap7, CAST(ap8 AS FLOAT) AS ap8, CAST(ap AS FLOAT) AS ap FROM dated WHERE date IS NOT NULL
