-- uses: scored_forms
WITH pairs AS (
    SELECT age, max(p) FILTER (history = 'without') AS p_without, max(p) FILTER (history = 'with') AS p_with
    FROM scored_forms
    WHERE submission_id IS NOT NULL
    GROUP BY submission_id, age
)
SELECT
    age,
    count(*) AS n_forms,
    count(*) FILTER (p_with <= p_without) AS n_violations,
    avg(p_without) AS mean_p_without,
    avg(p_with) AS mean_p_with,
    min(p_with - p_without) AS min_gain,
    max(p_with - p_without) AS max_gain,
    n_violations = 0 AS passed
FROM pairs
GROUP BY age
