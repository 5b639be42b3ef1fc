-- Reference result of the normalize_time query, in DuckDB SQL over the input tables.
WITH docs AS (SELECT doc_id, json_transform(body, '[["VARCHAR"]]') AS a FROM wind_feed_docs),
rows AS (SELECT doc_id, a[1] AS h, unnest(a[2:]) AS r, unnest(range(1, len(a))) AS row_no FROM docs),
t AS (SELECT doc_id, CAST(row_no AS INTEGER) AS row_no, r[list_position(h, 'time_tag')] AS time_tag FROM rows),
p AS (SELECT *, strptime(time_tag, '%Y-%m-%d %H:%M:%S.%g') AS ts FROM t)
SELECT doc_id, row_no, time_tag, ts, CAST(ts AS DATE) AS day, strftime(CAST(ts AS DATE), '%Y-%m-%d') AS day_text, epoch_ms(ts) AS epoch_ms FROM p
