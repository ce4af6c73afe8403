-- uses: working_cohort, diagnosis_grouping
WITH readable AS (
    SELECT * REPLACE (
        try_cast(age[2] AS INT) AS age,
        least(number_outpatient, 3)::INT AS number_outpatient,
        least(number_emergency, 3)::INT AS number_emergency,
        if(number_inpatient > 4, 4, least(number_inpatient, 3))::INT AS number_inpatient,
        (SELECT forest_group FROM diagnosis_grouping WHERE code = coalesce(diag_1, '?')) AS diag_1,
        (SELECT forest_group FROM diagnosis_grouping WHERE code = coalesce(diag_2, '?')) AS diag_2,
        (SELECT forest_group FROM diagnosis_grouping WHERE code = coalesce(diag_3, '?')) AS diag_3
    )
    FROM working_cohort
    WHERE COLUMNS('^(time_in_hospital|num_.*|number_.*)$') IS NOT NULL AND age IN (
        '[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)', '[70-80)', '[80-90)',
        '[90-100)'
    )
), filled AS (
    SELECT
        COLUMNS('^(encounter_id|patient_nbr|y|age|time_in_hospital|num_.*|number_.*)$'),
        coalesce(race, 'Sin registro') AS race,
        coalesce(COLUMNS([
            'gender', 'admission_type_id', 'discharge_disposition_id', 'admission_source_id', 'medical_specialty',
            'diag_1', 'diag_2', 'diag_3', 'max_glu_serum', 'a1cresult', 'metformin', 'repaglinide', 'nateglinide',
            'glimepiride', 'glipizide', 'glyburide', 'pioglitazone', 'rosiglitazone', 'acarbose', 'insulin',
            'glyburide_metformin', 'med_change', 'diabetesmed'
        ]), 'Sin registro') AS "text_\0"
    FROM readable
)
SELECT
    COLUMNS(lambda name: NOT starts_with(name, 'text_')),
    if(count(*) OVER (PARTITION BY COLUMNS('text_(.*)')) < 100, 'Otras', COLUMNS('text_(.*)')) AS "\1"
FROM filled
