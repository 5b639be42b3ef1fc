-- Reference result of the date_from_parts query, in DuckDB SQL over the input tables.
SELECT yyyy, mm, dd, TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) AS date, TRY_CAST(printf('%04d-%02d-%02d', yyyy, mm, dd) AS DATE) IS NOT NULL AS valid FROM (SELECT DISTINCT yyyy, mm, dd FROM index_records)
