-- uses: daily_worklist, cohort_rows
SELECT
    unit_id,
    count(*) AS n_listed,
    count(y) AS n_known,
    count(*) FILTER (y = 1) AS n_positive,
    count(y) FILTER (covered) AS n_covered,
    count(*) FILTER (y = 1 AND covered) AS n_caught,
    n_caught / nullif(n_positive, 0) AS coverage,
    n_caught / nullif(n_covered, 0) AS precision,
    n_caught * n_known / nullif(n_covered * n_positive, 0) AS lift
FROM daily_worklist LEFT JOIN (SELECT DISTINCT encounter_id, y FROM cohort_rows) USING (encounter_id)
GROUP BY unit_id
