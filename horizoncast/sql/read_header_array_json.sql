-- Reference result of the read_header_array_json query, in DuckDB SQL over the input tables.
WITH docs AS (SELECT doc_id, probe_id, kind, json_transform(body, '[["VARCHAR"]]') AS a FROM wind_feed_docs),
rows AS (SELECT doc_id, probe_id, kind, a[1] AS h, unnest(a[2:]) AS r, unnest(range(1, len(a))) AS row_no FROM docs)
SELECT doc_id, CAST(row_no AS INTEGER) AS row_no, probe_id, kind,
       map(h, list_transform(range(1, len(h) + 1), lambda i: r[i])) AS cells
FROM rows
