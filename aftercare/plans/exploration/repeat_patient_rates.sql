-- uses: cohort_rows
WITH stays AS (
    SELECT *, if(count(*) OVER (PARTITION BY patient_nbr) > 1, 'multiple', 'single') AS patient_kind
    FROM (SELECT DISTINCT encounter_id, patient_nbr, y FROM cohort_rows)
)
SELECT
    patient_kind,
    count(DISTINCT patient_nbr) AS n_patients,
    count(*) AS n_encounters,
    sum(y)::BIGINT AS n_positive,
    avg(y) AS rate
FROM stays
GROUP BY ALL
