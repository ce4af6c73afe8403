-- The cells of the cohort's eight counts; an unreadable one is null.
-- uses: encounter_cells
SELECT column_name, number
FROM encounter_cells
WHERE in_cohort
    AND column_name IN (
        'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
        'number_emergency', 'number_inpatient', 'number_diagnoses'
    )
