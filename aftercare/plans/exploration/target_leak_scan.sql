-- uses: encounter_cells
SELECT column_name, raw_value, count(*) AS n_rows, avg(y) AS rate
FROM encounter_cells
WHERE in_cohort AND NOT missing AND column_name NOT IN ('encounter_id', 'patient_nbr', 'readmitted')
GROUP BY ALL
HAVING n_rows >= 100 AND min(y) = max(y)
