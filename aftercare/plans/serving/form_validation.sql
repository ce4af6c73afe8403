-- uses: checked_forms
SELECT
    submission_id,
    valid,
    bad_fields,
    if(valid, COLUMNS([
        'age', 'admission_type_id', 'medical_specialty', 'time_in_hospital', 'number_diagnoses', 'num_medications',
        'number_inpatient', 'number_emergency', 'a1cresult', 'med_change'
    ]), NULL) AS "\0"
FROM checked_forms
WHERE submission_id IS NOT NULL
