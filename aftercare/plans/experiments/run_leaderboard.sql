-- uses: mapped_runs
WITH candidates AS (
    SELECT
        *,
        if(params['version'] IN ('V3', 'V4', 'V5', 'V6'), params['version'], 'forest') AS study,
        [nullif(metrics[name], 'NaN'::DOUBLE) FOR name IN CASE study
            WHEN 'V3' THEN ['pr_auc', 'roc_auc']
            WHEN 'V4' THEN ['f2', 'pr_auc', 'roc_auc']
            WHEN 'V5' THEN ['f2', 'precision', 'pr_auc']
            WHEN 'V6' THEN ['pr_auc', 'f2', 'roc_auc']
            ELSE ['cv_recall', 'recall']
        END] AS scores
    FROM mapped_runs
    WHERE status = 'FINISHED' AND parent_run_id IS NOT NULL
)
SELECT
    parent_run_id,
    study,
    count(*) OVER (PARTITION BY parent_run_id, study) AS n_candidates,
    run_id,
    run_name,
    experiment,
    coalesce(scores[1], scores[2], scores[3]) AS score
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY parent_run_id, study
    ORDER BY scores[1] DESC NULLS LAST, scores[2] DESC NULLS LAST, scores[3] DESC NULLS LAST, started_at, run_id
) = 1
