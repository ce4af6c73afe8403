-- uses: cohort_rows
SELECT DISTINCT
    encounter_id,
    y,
    count(*) OVER () / (count(DISTINCT y) OVER () * count(*) OVER (PARTITION BY y)) AS balanced_weight,
    if(y = 1, 5, 1)::DOUBLE AS fixed_weight
FROM cohort_rows
