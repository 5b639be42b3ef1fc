-- Reference result of the classification_report query, in DuckDB SQL over the input tables.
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
history AS (
  SELECT site_id, target_ts, horizon_days, issued_on, probability, model_version, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, target_ts, horizon_days
                                 ORDER BY written_at DESC, forecast_id DESC) AS rn
    FROM forecasts WHERE probability IS NOT NULL) WHERE rn = 1
),
hind AS (
  SELECT h.site_id, h.target_ts, h.horizon_days, h.issued_on, h.probability, h.model_version,
         CASE WHEN d.ap >= 0 THEN CAST(d.ap AS DOUBLE) END AS observed_ap
  FROM history h LEFT JOIN index_daily d
    ON d.site_id = h.site_id AND d.date = CAST(timezone('UTC', h.target_ts) AS DATE)
),
labelled AS (
  SELECT *, CASE WHEN observed_ap IS NULL THEN NULL WHEN observed_ap >= 15 THEN 1 ELSE 0 END AS label FROM hind
),
ev AS (
  SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS decision
  FROM labelled WHERE label IS NOT NULL AND probability IS NOT NULL
),
cm AS (
  SELECT horizon_days, count_if(label = 0 AND decision = 0) AS tn, count_if(label = 0 AND decision = 1) AS fp,
         count_if(label = 1 AND decision = 0) AS fn, count_if(label = 1 AND decision = 1) AS tp
  FROM ev GROUP BY horizon_days
),
c AS (SELECT horizon_days, CAST(tn AS DOUBLE) tn, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tp AS DOUBLE) tp FROM cm),
k AS (SELECT horizon_days, tn + fp + fn + tp AS n,
        coalesce(CAST(tn AS DOUBLE) / nullif(CAST(tn + fn AS DOUBLE), 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(CAST(tn + fp AS DOUBLE), 0), 0.0) AS r0, tn + fp AS s0,
        coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS r1, tp + fn AS s1, coalesce(CAST(tp + tn AS DOUBLE) / nullif(CAST(tn + fp + fn + tp AS DOUBLE), 0), 0.0) AS acc FROM c),
f AS (SELECT *, coalesce(CAST(2 * p0 * r0 AS DOUBLE) / nullif(CAST(p0 + r0 AS DOUBLE), 0), 0.0) AS f0, coalesce(CAST(2 * p1 * r1 AS DOUBLE) / nullif(CAST(p1 + r1 AS DOUBLE), 0), 0.0) AS f1 FROM k)
SELECT horizon_days, '0' AS class_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT horizon_days, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT horizon_days, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT horizon_days, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT horizon_days, 'weighted avg', coalesce(CAST(p0 * s0 + p1 * s1 AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0), coalesce(CAST(r0 * s0 + r1 * s1 AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0), coalesce(CAST(f0 * s0 + f1 * s1 AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0), CAST(n AS BIGINT) FROM f
