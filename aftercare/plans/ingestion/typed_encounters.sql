-- All encounters with numeric counts and null for the missing marker.
SELECT
    encounter_id,
    patient_nbr,
    nullif(race, '?') AS race,
    nullif(gender, '?') AS gender,
    nullif(age, '?') AS age,
    nullif(weight, '?') AS weight,
    nullif(admission_type_id, '?') AS admission_type_id,
    nullif(discharge_disposition_id, '?') AS discharge_disposition_id,
    nullif(admission_source_id, '?') AS admission_source_id,
    try_cast(regexp_extract(time_in_hospital, '^[0-9]{1,9}$') AS BIGINT) AS time_in_hospital,
    nullif(payer_code, '?') AS payer_code,
    nullif(medical_specialty, '?') AS medical_specialty,
    try_cast(regexp_extract(num_lab_procedures, '^[0-9]{1,9}$') AS BIGINT) AS num_lab_procedures,
    try_cast(regexp_extract(num_procedures, '^[0-9]{1,9}$') AS BIGINT) AS num_procedures,
    try_cast(regexp_extract(num_medications, '^[0-9]{1,9}$') AS BIGINT) AS num_medications,
    try_cast(regexp_extract(number_outpatient, '^[0-9]{1,9}$') AS BIGINT) AS number_outpatient,
    try_cast(regexp_extract(number_emergency, '^[0-9]{1,9}$') AS BIGINT) AS number_emergency,
    try_cast(regexp_extract(number_inpatient, '^[0-9]{1,9}$') AS BIGINT) AS number_inpatient,
    nullif(diag_1, '?') AS diag_1,
    nullif(diag_2, '?') AS diag_2,
    nullif(diag_3, '?') AS diag_3,
    try_cast(regexp_extract(number_diagnoses, '^[0-9]{1,9}$') AS BIGINT) AS number_diagnoses,
    nullif(max_glu_serum, '?') AS max_glu_serum,
    nullif(a1cresult, '?') AS a1cresult,
    nullif(metformin, '?') AS metformin,
    nullif(repaglinide, '?') AS repaglinide,
    nullif(nateglinide, '?') AS nateglinide,
    nullif(chlorpropamide, '?') AS chlorpropamide,
    nullif(glimepiride, '?') AS glimepiride,
    nullif(acetohexamide, '?') AS acetohexamide,
    nullif(glipizide, '?') AS glipizide,
    nullif(glyburide, '?') AS glyburide,
    nullif(tolbutamide, '?') AS tolbutamide,
    nullif(pioglitazone, '?') AS pioglitazone,
    nullif(rosiglitazone, '?') AS rosiglitazone,
    nullif(acarbose, '?') AS acarbose,
    nullif(miglitol, '?') AS miglitol,
    nullif(troglitazone, '?') AS troglitazone,
    nullif(tolazamide, '?') AS tolazamide,
    nullif(examide, '?') AS examide,
    nullif(citoglipton, '?') AS citoglipton,
    nullif(insulin, '?') AS insulin,
    nullif(glyburide_metformin, '?') AS glyburide_metformin,
    nullif(glipizide_metformin, '?') AS glipizide_metformin,
    nullif(glimepiride_pioglitazone, '?') AS glimepiride_pioglitazone,
    nullif(metformin_rosiglitazone, '?') AS metformin_rosiglitazone,
    nullif(metformin_pioglitazone, '?') AS metformin_pioglitazone,
    nullif(med_change, '?') AS med_change,
    nullif(diabetesmed, '?') AS diabetesmed,
    nullif(readmitted, '?') AS readmitted
FROM encounters
