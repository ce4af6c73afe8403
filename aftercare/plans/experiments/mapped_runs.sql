-- The runs with their parameters and metrics as maps.
SELECT * REPLACE (map_from_entries(params) AS params, map_from_entries(metrics) AS metrics) FROM tracking_runs
