-- uses: cohort_rows, form_validation
WITH vocabulary AS (
    SELECT list_sort(list(DISTINCT coalesce(
        COLUMNS('^(age|admission_type_id|medical_specialty|a1cresult|med_change)$'), '?'
    ))) AS "\0"
    FROM cohort_rows
), coded AS (
    SELECT
        submission_id,
        [age, admission_type_id, medical_specialty, a1cresult, med_change] AS own,
        (SELECT [v.age, v.admission_type_id, v.medical_specialty, v.a1cresult, v.med_change] FROM vocabulary AS v)
            AS known
    FROM form_validation
    WHERE valid
)
SELECT
    submission_id,
    codes[1] AS age_code,
    codes[2] AS admission_type_id_code,
    codes[3] AS medical_specialty_code,
    codes[4] AS a1cresult_code,
    codes[5] AS med_change_code,
    [codes[i] + len(flatten(known[:i - 1])) FOR i IN range(1, 6) IF codes[i] IS NOT NULL]::INT[] AS hot_slots,
    len(flatten(known))::INT AS n_slots
FROM (SELECT *, [list_position(known[i], own[i]) - 1 FOR i IN range(1, 6)] AS codes FROM coded)
