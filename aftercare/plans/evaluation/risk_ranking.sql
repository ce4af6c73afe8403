SELECT
    *,
    row_number() OVER so_far AS place,
    CASE WHEN p < 0.114::DOUBLE THEN 'bajo' WHEN p < 0.228::DOUBLE THEN 'medio' ELSE 'alto' END AS risk_band,
    p / 0.114::DOUBLE AS times_base,
    sum(p) OVER so_far / nullif(sum(p) OVER (PARTITION BY model_name), 0) AS risk_covered
FROM (SELECT model_name, encounter_id, max(p) AS p FROM model_scores WHERE p BETWEEN 0 AND 1 GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model_name ORDER BY p DESC, encounter_id)
