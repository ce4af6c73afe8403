-- The evaluation record of each model overall, in each fold and in each subgroup.
-- uses: usable_scores
WITH audited AS (
    SELECT *
    FROM usable_scores JOIN (SELECT DISTINCT encounter_id, race, payer_code FROM encounters) USING (encounter_id)
), members AS (
    SELECT model_name, 'overall' AS attribute, '' AS subgroup, y, p FROM usable_scores
    UNION ALL
    SELECT model_name, 'fold', fold::VARCHAR, y, p FROM usable_scores WHERE fold IS NOT NULL
    UNION ALL
    SELECT model_name, 'race', coalesce(nullif(race, '?'), 'Sin registro'), y, p FROM audited
    UNION ALL
    SELECT model_name, 'payer_code', coalesce(nullif(payer_code, '?'), 'Sin registro'), y, p FROM audited
), ordered AS (
    SELECT
        *,
        sum(1 - y) OVER (PARTITION BY model_name, attribute, subgroup ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_name, attribute, subgroup, p) / 2 AS negatives_beaten,
        avg(y) OVER (PARTITION BY model_name, attribute, subgroup ORDER BY p DESC) AS precision_here
    FROM members
)
SELECT
    model_name,
    attribute,
    subgroup,
    count(*) AS n_rows,
    avg(y) AS base_rate,
    count(*) FILTER (p >= 0.3::DOUBLE AND y = 1) AS tp,
    count(*) FILTER (p >= 0.3::DOUBLE AND y = 0) AS fp,
    count(*) FILTER (y = 1) - tp AS fn,
    count(*) FILTER (y = 0) - fp AS tn,
    (tp + tn) / n_rows AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision,
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tn = 0, 0, tn / (tn + fp)) AS specificity,
    if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)) AS f1,
    if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS f2,
    if(tp = 0, 0, 5 * tp / (5 * tp + fn + 4 * fp)) AS f05,
    (recall + specificity) / count(DISTINCT y) AS balanced_accuracy,
    (tp + fp) / nullif(tp, 0) AS followups_per_hit,
    avg(negatives_beaten) FILTER (y = 1) / nullif(fp + tn, 0) AS roc_auc,
    coalesce(avg(precision_here) FILTER (y = 1), 0) AS pr_auc,
    avg((p - y) ** 2) AS brier
FROM ordered
GROUP BY model_name, attribute, subgroup
