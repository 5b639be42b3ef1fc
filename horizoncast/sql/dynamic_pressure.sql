-- Reference result of the dynamic_pressure query, in DuckDB SQL over the input tables.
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
)
SELECT probe_id, ts, density, speed, 1.6726e-6 * density * speed * speed AS pressure FROM joined
