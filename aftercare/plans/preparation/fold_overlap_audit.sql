WITH members AS (
    SELECT DISTINCT model_name, fold, encounter_id, patient_nbr, readmitted
    FROM model_scores JOIN encounters USING (encounter_id)
    WHERE fold IS NOT NULL
)
SELECT
    model_name,
    fold,
    count(*) AS n_encounters,
    count(DISTINCT patient_nbr) AS n_patients,
    count(*) FILTER (readmitted = '<30') AS n_positive,
    n_positive / n_encounters AS rate,
    count(DISTINCT patient_nbr) FILTER (n_folds > 1) AS n_shared_patients,
    count(*) FILTER (n_folds > 1) AS n_affected,
    n_affected / n_encounters AS affected_share
FROM (SELECT *, count(DISTINCT fold) OVER (PARTITION BY model_name, patient_nbr) AS n_folds FROM members)
GROUP BY model_name, fold
