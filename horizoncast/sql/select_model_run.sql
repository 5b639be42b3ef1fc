-- Reference result of the select_model_run query, in DuckDB SQL over the input tables.
SELECT model_name, max(horizon_days) AS horizon_days,
  max(CASE WHEN version = 1 THEN version END) AS pinned_version, max(CASE WHEN version = 1 THEN path END) AS pinned_path,
  max(CASE WHEN alias = 'champion' THEN version END) AS champion_version,
  max(CASE WHEN alias = 'champion' THEN path END) AS champion_path, max(version) AS latest_version
FROM model_runs GROUP BY model_name
