-- uses: usable_scores
WITH positions AS (
    SELECT model_name, sorted, unnest(range(11)) * (len(sorted) - 1) AS tenths
    FROM (SELECT model_name, list(p ORDER BY p) AS sorted FROM usable_scores GROUP BY model_name)
), edges AS (
    SELECT
        model_name,
        sorted[tenths // 10 + 1] AS below,
        below + (coalesce(sorted[tenths // 10 + 2], below) - below) * (tenths % 10) / 10 AS edge
    FROM positions
    WHERE edge > sorted[1]
)
SELECT
    scores.model_name,
    row_number() OVER (PARTITION BY scores.model_name ORDER BY edge)::INT AS group_no,
    count(*) AS n_rows,
    min(p) AS min_p,
    max(p) AS max_p,
    avg(p) AS mean_p,
    avg(y) AS observed,
    observed - mean_p AS difference
FROM usable_scores AS scores ASOF LEFT JOIN edges ON scores.model_name = edges.model_name AND p <= edge
GROUP BY scores.model_name, edge
