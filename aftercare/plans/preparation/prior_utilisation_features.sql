-- uses: working_cohort
SELECT DISTINCT
    encounter_id,
    coalesce(number_outpatient, 0) + coalesce(number_emergency, 0) + coalesce(number_inpatient, 0) AS prior_total,
    if(number_inpatient > 0, 1, 0) AS had_inpatient,
    if(number_emergency > 0, 1, 0) AS had_emergency,
    if(number_outpatient > 0, 1, 0) AS had_outpatient
FROM working_cohort
