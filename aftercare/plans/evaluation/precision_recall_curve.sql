-- uses: usable_scores
SELECT DISTINCT
    model_name,
    p AS threshold,
    sum(y) OVER flagged::BIGINT AS tp,
    sum(1 - y) OVER flagged::BIGINT AS fp,
    tp / (tp + fp) AS precision,
    coalesce(tp / nullif(sum(y) OVER (PARTITION BY model_name), 0), 1) AS recall
FROM usable_scores
WINDOW flagged AS (PARTITION BY model_name ORDER BY p DESC)
