-- Reference result of the filter_complete query, in DuckDB SQL over the input tables.
WITH dated AS (
  SELECT site_id, file_id, landed_at,
         TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) AS date,
         CAST(kp1 AS DOUBLE) AS kp1, CAST(kp2 AS DOUBLE) AS kp2, CAST(kp3 AS DOUBLE) AS kp3, CAST(kp4 AS DOUBLE) AS kp4, CAST(kp5 AS DOUBLE) AS kp5, CAST(kp6 AS DOUBLE) AS kp6, CAST(kp7 AS DOUBLE) AS kp7, CAST(kp8 AS DOUBLE) AS kp8, CAST(ap1 AS DOUBLE) AS ap1, CAST(ap2 AS DOUBLE) AS ap2, CAST(ap3 AS DOUBLE) AS ap3, CAST(ap4 AS DOUBLE) AS ap4, CAST(ap5 AS DOUBLE) AS ap5, CAST(ap6 AS DOUBLE) AS ap6, CAST(ap7 AS DOUBLE) AS ap7, CAST(ap8 AS DOUBLE) AS ap8, CAST(ap AS DOUBLE) AS ap
  FROM index_records
)
SELECT site_id, date, kp1, kp2, kp3, kp4, kp5, kp6, kp7, kp8, ap1, ap2, ap3, ap4, ap5, ap6, ap7, ap8, ap FROM dated WHERE date IS NOT NULL AND (kp1 IS NOT NULL AND NOT lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan') AND kp1 >= 0) AND (kp2 IS NOT NULL AND NOT lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan') AND kp2 >= 0) AND (kp3 IS NOT NULL AND NOT lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan') AND kp3 >= 0) AND (kp4 IS NOT NULL AND NOT lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan') AND kp4 >= 0) AND (kp5 IS NOT NULL AND NOT lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan') AND kp5 >= 0) AND (kp6 IS NOT NULL AND NOT lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan') AND kp6 >= 0) AND (kp7 IS NOT NULL AND NOT lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan') AND kp7 >= 0) AND (kp8 IS NOT NULL AND NOT lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan') AND kp8 >= 0) AND (ap1 IS NOT NULL AND NOT lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan') AND ap1 >= 0) AND (ap2 IS NOT NULL AND NOT lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan') AND ap2 >= 0) AND (ap3 IS NOT NULL AND NOT lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan') AND ap3 >= 0) AND (ap4 IS NOT NULL AND NOT lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan') AND ap4 >= 0) AND (ap5 IS NOT NULL AND NOT lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan') AND ap5 >= 0) AND (ap6 IS NOT NULL AND NOT lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan') AND ap6 >= 0) AND (ap7 IS NOT NULL AND NOT lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan') AND ap7 >= 0) AND (ap8 IS NOT NULL AND NOT lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan') AND ap8 >= 0) AND (ap IS NOT NULL AND NOT lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan') AND ap >= 0)
