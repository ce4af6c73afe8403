-- uses: checked_forms
SELECT
    unit_id,
    discharge_date,
    coalesce(bad_fields[1], 'valid') AS reason,
    count(*) AS n_submissions,
    min(submission_id) AS first_submission_id
FROM checked_forms
WHERE submission_id IS NOT NULL
GROUP BY ALL
