WITH children AS (
    SELECT * FROM tracking_runs WHERE status = 'FINISHED' AND parent_run_id IS NOT NULL
), varied AS (
    SELECT parent_run_id, entry_key
    FROM (SELECT parent_run_id, unnest(params, recursive := true) FROM children)
    GROUP BY ALL
    HAVING count(DISTINCT entry_value) > 1
), ranges AS (
    SELECT
        parent_run_id,
        entry_key AS metric,
        count(*) AS n_runs,
        min(entry_value) AS min_value,
        max(entry_value) AS max_value,
        first(run_id ORDER BY entry_value, started_at, run_id) AS min_run_id,
        first(run_id ORDER BY entry_value DESC, started_at, run_id) AS max_run_id
    FROM (SELECT parent_run_id, run_id, started_at, unnest(metrics, recursive := true) FROM children)
    WHERE isfinite(entry_value)
    GROUP BY ALL
)
SELECT ranges.*, max_value - min_value AS spread, coalesce(names, []) AS varied_params
FROM ranges
LEFT JOIN (SELECT parent_run_id, list(entry_key ORDER BY entry_key) AS names FROM varied GROUP BY ALL)
    USING (parent_run_id)
