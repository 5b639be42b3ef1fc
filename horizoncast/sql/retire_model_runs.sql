-- Reference result of the retire_model_runs query, in DuckDB SQL over the input tables.
SELECT run_id, model_name, version, path,
       coalesce(alias = 'champion', false) OR version = 1 OR version = max(version) OVER (PARTITION BY model_name) AS keep
FROM model_runs
