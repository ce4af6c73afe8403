-- uses: working_cohort, diagnosis_grouping
SELECT
    encounter_id,
    patient_nbr,
    coalesce(race, '?') AS race,
    y,
    COLUMNS('^(time_in_hospital|num_.*|number_.*)$'),
    coalesce(COLUMNS('^(gender|age|admission_.*|discharge_disposition_id|medical_specialty)$'), '?') AS "\0",
    (SELECT logistic_group FROM diagnosis_grouping WHERE code = coalesce(diag_1, '?')) AS diag_1,
    (SELECT logistic_group FROM diagnosis_grouping WHERE code = coalesce(diag_2, '?')) AS diag_2,
    (SELECT logistic_group FROM diagnosis_grouping WHERE code = coalesce(diag_3, '?')) AS diag_3,
    coalesce(COLUMNS([
        'max_glu_serum', 'a1cresult', 'metformin', 'repaglinide', 'nateglinide', 'glimepiride', 'glipizide',
        'glyburide', 'pioglitazone', 'rosiglitazone', 'acarbose', 'insulin', 'glyburide_metformin', 'med_change',
        'diabetesmed'
    ]), '?') AS "\0"
FROM working_cohort
