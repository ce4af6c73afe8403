WITH stored AS (
    SELECT run_id, 'param' AS kind, entry.entry_key, entry.entry_value AS text_value, NULL::DOUBLE AS number_value
    FROM (SELECT run_id, unnest(params) AS entry FROM tracking_runs)
    UNION ALL
    SELECT run_id, 'metric', entry.entry_key, NULL, entry.entry_value
    FROM (SELECT run_id, unnest(metrics) AS entry FROM tracking_runs)
    UNION ALL
    SELECT run_id, 'tag', entry.entry_key, entry.entry_value, NULL
    FROM (SELECT run_id, unnest(tags) AS entry FROM tracking_runs)
), called AS (
    SELECT
        run_id,
        kind,
        entry_key,
        if(kind = 'metric', NULL, entry_value) AS text_value,
        if(kind = 'metric', try_cast(regexp_extract(entry_value, '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE), NULL)
            AS number_value,
        row_number() OVER (ORDER BY logged_at, call_id) AS turn
    FROM tracking_calls SEMI JOIN tracking_runs USING (run_id)
    WHERE kind IN ('param', 'metric', 'tag') AND (text_value IS NOT NULL OR isfinite(number_value))
)
SELECT * EXCLUDE (turn)
FROM (SELECT *, 0 AS turn FROM stored UNION ALL SELECT * FROM called)
QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_key ORDER BY if(kind = 'param', turn, -turn)) = 1
