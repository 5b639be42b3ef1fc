-- Reference result of the assemble_features query, in DuckDB SQL over the input tables.
SELECT * FROM (VALUES (1, 'kp1', 'float32'), (2, 'kp2', 'float32'), (3, 'kp3', 'float32'), (4, 'kp4', 'float32'), (5, 'kp5', 'float32'), (6, 'kp6', 'float32'), (7, 'kp7', 'float32'), (8, 'kp8', 'float32'), (9, 'ap1', 'float32'), (10, 'ap2', 'float32'), (11, 'ap3', 'float32'), (12, 'ap4', 'float32'), (13, 'ap5', 'float32'), (14, 'ap6', 'float32'), (15, 'ap7', 'float32'), (16, 'ap8', 'float32'), (17, 'cloud_cover_mean', 'float32'), (18, 'precipitation_sum', 'float32'), (19, 'sunshine_duration', 'float32'), (20, 'kp_mean', 'float32'), (21, 'kp_max', 'float32'), (22, 'kp_mean_lag_1', 'float32'), (23, 'kp_max_lag_1', 'float32'), (24, 'kp_mean_lag_2', 'float32'), (25, 'kp_max_lag_2', 'float32'), (26, 'kp_mean_lag_3', 'float32'), (27, 'kp_max_lag_3', 'float32')) AS t(position, feature, dtype)
