-- uses: cohort_counts
SELECT
    column_name,
    count(number) AS n_values,
    avg(number) AS mean_value,
    median(number) AS median_value,
    max(number) AS max_value,
    CASE WHEN n_values < 3 THEN NULL WHEN min(number) = max(number) THEN 0 ELSE skewness(number) END AS skewness
FROM cohort_counts
GROUP BY column_name
