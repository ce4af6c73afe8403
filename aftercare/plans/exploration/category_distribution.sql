-- uses: encounter_cells
SELECT
    column_name,
    coalesce(raw_value, '?') AS raw_value,
    count(*) AS n_rows,
    sum(y)::BIGINT AS n_positive,
    avg(y) AS rate,
    count(*) / (SELECT count(*) FROM encounters) AS share
FROM encounter_cells
WHERE column_name IN ('a1cresult', 'max_glu_serum', 'readmitted')
GROUP BY 1, 2
