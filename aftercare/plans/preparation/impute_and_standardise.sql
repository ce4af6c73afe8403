-- uses: working_cohort
WITH counts AS (
    SELECT encounter_id, COLUMNS('^(time_in_hospital|num_.*|number_.*)$') FROM working_cohort
), filled AS (
    SELECT encounter_id, coalesce(COLUMNS('^(time|num).*'), median(COLUMNS('^(time|num).*')) OVER ()) AS "\0"
    FROM counts
)
SELECT DISTINCT
    encounter_id,
    (COLUMNS('^(time|num).*') - avg(COLUMNS('^(time|num).*')) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('^(time|num).*')) OVER (), 0), 1) AS "\0"
FROM filled
