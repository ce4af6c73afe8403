-- The typed records whose ids and counts are whole numbers.
-- uses: extract_records
SELECT
    path,
    row_no,
    try_cast(field['encounter_id'] AS BIGINT) AS encounter_id,
    try_cast(field['patient_nbr'] AS BIGINT) AS patient_nbr,
    nullif(field['race'], '?') AS race,
    nullif(field['gender'], '?') AS gender,
    nullif(field['age'], '?') AS age,
    nullif(field['weight'], '?') AS weight,
    nullif(field['admission_type_id'], '?') AS admission_type_id,
    nullif(field['discharge_disposition_id'], '?') AS discharge_disposition_id,
    nullif(field['admission_source_id'], '?') AS admission_source_id,
    try_cast(field['time_in_hospital'] AS BIGINT) AS time_in_hospital,
    nullif(field['payer_code'], '?') AS payer_code,
    nullif(field['medical_specialty'], '?') AS medical_specialty,
    try_cast(field['num_lab_procedures'] AS BIGINT) AS num_lab_procedures,
    try_cast(field['num_procedures'] AS BIGINT) AS num_procedures,
    try_cast(field['num_medications'] AS BIGINT) AS num_medications,
    try_cast(field['number_outpatient'] AS BIGINT) AS number_outpatient,
    try_cast(field['number_emergency'] AS BIGINT) AS number_emergency,
    try_cast(field['number_inpatient'] AS BIGINT) AS number_inpatient,
    nullif(field['diag_1'], '?') AS diag_1,
    nullif(field['diag_2'], '?') AS diag_2,
    nullif(field['diag_3'], '?') AS diag_3,
    try_cast(field['number_diagnoses'] AS BIGINT) AS number_diagnoses,
    nullif(field['max_glu_serum'], '?') AS max_glu_serum,
    nullif(field['a1cresult'], '?') AS a1cresult,
    nullif(field['metformin'], '?') AS metformin,
    nullif(field['repaglinide'], '?') AS repaglinide,
    nullif(field['nateglinide'], '?') AS nateglinide,
    nullif(field['chlorpropamide'], '?') AS chlorpropamide,
    nullif(field['glimepiride'], '?') AS glimepiride,
    nullif(field['acetohexamide'], '?') AS acetohexamide,
    nullif(field['glipizide'], '?') AS glipizide,
    nullif(field['glyburide'], '?') AS glyburide,
    nullif(field['tolbutamide'], '?') AS tolbutamide,
    nullif(field['pioglitazone'], '?') AS pioglitazone,
    nullif(field['rosiglitazone'], '?') AS rosiglitazone,
    nullif(field['acarbose'], '?') AS acarbose,
    nullif(field['miglitol'], '?') AS miglitol,
    nullif(field['troglitazone'], '?') AS troglitazone,
    nullif(field['tolazamide'], '?') AS tolazamide,
    nullif(field['examide'], '?') AS examide,
    nullif(field['citoglipton'], '?') AS citoglipton,
    nullif(field['insulin'], '?') AS insulin,
    nullif(field['glyburide_metformin'], '?') AS glyburide_metformin,
    nullif(field['glipizide_metformin'], '?') AS glipizide_metformin,
    nullif(field['glimepiride_pioglitazone'], '?') AS glimepiride_pioglitazone,
    nullif(field['metformin_rosiglitazone'], '?') AS metformin_rosiglitazone,
    nullif(field['metformin_pioglitazone'], '?') AS metformin_pioglitazone,
    nullif(field['med_change'], '?') AS med_change,
    nullif(field['diabetesmed'], '?') AS diabetesmed,
    nullif(field['readmitted'], '?') AS readmitted
FROM extract_records
WHERE regexp_full_match(field['encounter_id'], '[0-9]{1,18}')
    AND regexp_full_match(field['patient_nbr'], '[0-9]{1,18}')
    AND list_bool_and([regexp_full_match(field[name], '[0-9]{1,9}') FOR name IN [
        'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
        'number_emergency', 'number_inpatient', 'number_diagnoses'
    ]])
