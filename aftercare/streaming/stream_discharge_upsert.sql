-- uses: scored_forms
SELECT
    encounter_id,
    submission_id,
    unit_id,
    discharge_date,
    servicio_alta,
    p,
    risk_level,
    count(*) OVER (PARTITION BY encounter_id) AS n_versions
FROM scored_forms
WHERE history = 'own' AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY submitted_at DESC, submission_id DESC) = 1
