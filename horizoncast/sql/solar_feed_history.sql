-- Reference result of the solar_feed_history query, in DuckDB SQL over the input tables.
WITH docs AS (
  SELECT doc_id, probe_id, kind, fetched_at, json_transform(body, '[["VARCHAR"]]') AS a FROM wind_feed_docs
),
data_rows AS (
  SELECT doc_id, probe_id, kind, fetched_at, a[1] AS h, unnest(a[2:]) AS r, generate_subscripts(a[2:], 1) AS row_no FROM docs
),
cells AS (
  SELECT probe_id, kind, fetched_at, doc_id, row_no, try_strptime(r[list_position(h, 'time_tag')], '%Y-%m-%d %H:%M:%S.%g') AS ts,
         TRY_CAST(r[list_position(h, 'density')] AS DOUBLE) AS density, TRY_CAST(r[list_position(h, 'speed')] AS DOUBLE) AS speed,
         TRY_CAST(r[list_position(h, 'temperature')] AS DOUBLE) AS temperature, TRY_CAST(r[list_position(h, 'bz_gsm')] AS DOUBLE) AS bz_gsm
  FROM data_rows
),
newest AS (
  SELECT * FROM cells WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY probe_id, kind, ts ORDER BY fetched_at DESC, doc_id DESC, row_no DESC) = 1
)
SELECT probe_id, ts, max(CASE WHEN kind = 'plasma' THEN density END) AS density, max(CASE WHEN kind = 'plasma' THEN speed END) AS speed,
       max(CASE WHEN kind = 'plasma' THEN temperature END) AS temperature, max(CASE WHEN kind = 'mag' THEN bz_gsm END) AS bz_gsm
FROM newest GROUP BY probe_id, ts
