-- uses: cohort_rows, diagnosis_grouping
SELECT
    forest_group AS diagnosis_group,
    count(DISTINCT nullif(diag_1, '?')) AS n_codes,
    count(*) AS n_rows,
    sum(y)::BIGINT AS n_positive,
    avg(y) AS rate
FROM cohort_rows JOIN diagnosis_grouping ON coalesce(diag_1, '?') = code
GROUP BY ALL
HAVING n_rows >= 100
