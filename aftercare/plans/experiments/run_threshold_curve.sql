-- uses: mapped_runs
SELECT
    run_id,
    experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY params['umbral']::DOUBLE, started_at, run_id) AS point_no,
    params['umbral']::DOUBLE AS threshold,
    metrics['recall'] AS recall,
    metrics['precision'] AS precision
FROM mapped_runs
WHERE params['version'] = 'V5' AND regexp_full_match(params['umbral'], '[0-9]+(\.[0-9]+)?')
