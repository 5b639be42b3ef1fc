-- Reference result of the slot_summary query, in DuckDB SQL over the input tables.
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
    FROM dated WHERE date IS NOT NULL AND (TRUE)
  ) WHERE rn = 1
),
slots AS (SELECT site_id, date, list_filter([CAST(kp1 AS DOUBLE), CAST(kp2 AS DOUBLE), CAST(kp3 AS DOUBLE), CAST(kp4 AS DOUBLE), CAST(kp5 AS DOUBLE), CAST(kp6 AS DOUBLE), CAST(kp7 AS DOUBLE), CAST(kp8 AS DOUBLE)], lambda x: x IS NOT NULL AND NOT isnan(x)) AS v FROM best)
SELECT site_id, date, CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) END AS kp_mean, list_max(v) AS kp_max FROM slots
