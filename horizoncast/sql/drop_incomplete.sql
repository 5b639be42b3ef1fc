-- Reference result of the drop_incomplete query, in DuckDB SQL over the input tables.
WITH dated AS (
  SELECT site_id, file_id, landed_at,
         TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) AS date,
         CAST(kp1 AS DOUBLE) AS kp1, CAST(kp2 AS DOUBLE) AS kp2, CAST(kp3 AS DOUBLE) AS kp3, CAST(kp4 AS DOUBLE) AS kp4, CAST(kp5 AS DOUBLE) AS kp5, CAST(kp6 AS DOUBLE) AS kp6, CAST(kp7 AS DOUBLE) AS kp7, CAST(kp8 AS DOUBLE) AS kp8, CAST(ap1 AS DOUBLE) AS ap1, CAST(ap2 AS DOUBLE) AS ap2, CAST(ap3 AS DOUBLE) AS ap3, CAST(ap4 AS DOUBLE) AS ap4, CAST(ap5 AS DOUBLE) AS ap5, CAST(ap6 AS DOUBLE) AS ap6, CAST(ap7 AS DOUBLE) AS ap7, CAST(ap8 AS DOUBLE) AS ap8, CAST(ap AS DOUBLE) AS ap
  FROM index_records
)
SELECT site_id, date, kp1, kp2, kp3, kp4, kp5, kp6, kp7, kp8, ap1, ap2, ap3, ap4, ap5, ap6, ap7, ap8, ap FROM dated WHERE date IS NOT NULL AND NOT ((kp1 IS NULL OR lower(CAST(kp1 AS VARCHAR)) IN ('nan', '-nan')) OR (kp2 IS NULL OR lower(CAST(kp2 AS VARCHAR)) IN ('nan', '-nan')) OR (kp3 IS NULL OR lower(CAST(kp3 AS VARCHAR)) IN ('nan', '-nan')) OR (kp4 IS NULL OR lower(CAST(kp4 AS VARCHAR)) IN ('nan', '-nan')) OR (kp5 IS NULL OR lower(CAST(kp5 AS VARCHAR)) IN ('nan', '-nan')) OR (kp6 IS NULL OR lower(CAST(kp6 AS VARCHAR)) IN ('nan', '-nan')) OR (kp7 IS NULL OR lower(CAST(kp7 AS VARCHAR)) IN ('nan', '-nan')) OR (kp8 IS NULL OR lower(CAST(kp8 AS VARCHAR)) IN ('nan', '-nan')) OR (ap1 IS NULL OR lower(CAST(ap1 AS VARCHAR)) IN ('nan', '-nan')) OR (ap2 IS NULL OR lower(CAST(ap2 AS VARCHAR)) IN ('nan', '-nan')) OR (ap3 IS NULL OR lower(CAST(ap3 AS VARCHAR)) IN ('nan', '-nan')) OR (ap4 IS NULL OR lower(CAST(ap4 AS VARCHAR)) IN ('nan', '-nan')) OR (ap5 IS NULL OR lower(CAST(ap5 AS VARCHAR)) IN ('nan', '-nan')) OR (ap6 IS NULL OR lower(CAST(ap6 AS VARCHAR)) IN ('nan', '-nan')) OR (ap7 IS NULL OR lower(CAST(ap7 AS VARCHAR)) IN ('nan', '-nan')) OR (ap8 IS NULL OR lower(CAST(ap8 AS VARCHAR)) IN ('nan', '-nan')) OR (ap IS NULL OR lower(CAST(ap AS VARCHAR)) IN ('nan', '-nan')))
