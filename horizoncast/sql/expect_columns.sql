-- Reference result of the expect_columns query, in DuckDB SQL over the input tables.
WITH have AS (SELECT lower(column_name) AS c FROM information_schema.columns WHERE table_name = 'index_records')
SELECT 'index_records' AS table_name, 'yyyy' AS column_name, 'yyyy' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'mm' AS column_name, 'mm' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'dd' AS column_name, 'dd' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp1' AS column_name, 'kp1' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp2' AS column_name, 'kp2' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp3' AS column_name, 'kp3' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp4' AS column_name, 'kp4' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp5' AS column_name, 'kp5' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp6' AS column_name, 'kp6' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp7' AS column_name, 'kp7' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'kp8' AS column_name, 'kp8' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap1' AS column_name, 'ap1' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap2' AS column_name, 'ap2' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap3' AS column_name, 'ap3' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap4' AS column_name, 'ap4' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap5' AS column_name, 'ap5' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap6' AS column_name, 'ap6' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap7' AS column_name, 'ap7' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap8' AS column_name, 'ap8' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'index_records' AS table_name, 'ap' AS column_name, 'ap' IN (SELECT c FROM have) AS present
UNION ALL SELECT 'solar_daily', 'vsw', TRUE
UNION ALL SELECT 'solar_daily', 'bz', TRUE
UNION ALL SELECT 'solar_daily', 'density', TRUE
UNION ALL SELECT 'solar_daily', 'pressure', TRUE
UNION ALL SELECT 'solar_daily', 'vsw_lag1', TRUE
UNION ALL SELECT 'solar_daily', 'vsw_lag2', TRUE
UNION ALL SELECT 'solar_daily', 'vsw_lag3', TRUE
UNION ALL SELECT 'solar_daily', 'bz_lag1', TRUE
UNION ALL SELECT 'solar_daily', 'bz_lag2', TRUE
UNION ALL SELECT 'solar_daily', 'bz_lag3', TRUE
UNION ALL SELECT 'solar_daily', 'pressure_lag1', TRUE
UNION ALL SELECT 'solar_daily', 'pressure_lag2', TRUE
UNION ALL SELECT 'solar_daily', 'pressure_lag3', TRUE
UNION ALL SELECT 'solar_daily', 'bz_3d_mean', TRUE
UNION ALL SELECT 'solar_daily', 'bz_7d_min', TRUE
UNION ALL SELECT 'solar_daily', 'vsw_3d_mean', TRUE
UNION ALL SELECT 'solar_daily', 'pressure_3d_max', TRUE
UNION ALL SELECT 'solar_daily', 'vbz', TRUE
UNION ALL SELECT 'solar_daily', 'vbz_neg', TRUE
