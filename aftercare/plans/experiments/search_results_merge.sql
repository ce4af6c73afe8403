-- uses: mapped_runs
WITH searched AS (
    SELECT
        experiment,
        params['hp_peso_positivo'] AS hp_peso_positivo,
        params['hp_n_estimators'] AS hp_n_estimators,
        params['hp_max_depth'] AS hp_max_depth,
        params['hp_min_samples_leaf'] AS hp_min_samples_leaf,
        params['hp_min_samples_split'] AS hp_min_samples_split,
        params['hp_criterion'] AS hp_criterion,
        run_id,
        started_at,
        metrics['cv_recall'] AS cv_recall,
        metrics['cv_recall_desv'] AS cv_recall_desv
    FROM mapped_runs
), firsts AS (
    SELECT *, count(*) OVER alike AS n_runs
    FROM searched
    WHERE NOT isnan(cv_recall) AND COLUMNS('^hp_') IS NOT NULL
    WINDOW alike AS (
        PARTITION BY experiment, hp_peso_positivo, hp_n_estimators, hp_max_depth, hp_min_samples_leaf,
            hp_min_samples_split, hp_criterion
    )
    QUALIFY row_number() OVER (alike ORDER BY started_at, run_id) = 1
)
SELECT
    * EXCLUDE (started_at),
    row_number() OVER (PARTITION BY experiment ORDER BY cv_recall DESC, started_at, run_id) AS place
FROM firsts
