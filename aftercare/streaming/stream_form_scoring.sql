-- uses: scored_forms
SELECT submission_id, encounter_id, unit_id, discharge_date, p, risk_level, model_version
FROM scored_forms
WHERE history = 'own' AND submission_id IS NOT NULL
