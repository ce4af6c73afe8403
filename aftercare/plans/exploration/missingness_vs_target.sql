-- uses: encounter_cells
SELECT
    column_name,
    count(*) FILTER (missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct,
    avg(y) FILTER (missing) AS rate_missing,
    avg(y) FILTER (NOT missing) AS rate_present,
    rate_missing - rate_present AS difference,
    n_missing >= 100 AS supported
FROM encounter_cells
GROUP BY column_name
HAVING n_missing > 0
