-- uses: scored_forms
SELECT submission_id, encounter_id, p, risk_level, threshold, model_version
FROM scored_forms
WHERE history = 'own' AND submission_id IS NOT NULL
