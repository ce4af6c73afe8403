-- uses: usable_scores
WITH placed AS (
    SELECT
        model_name,
        y,
        row_number() OVER (PARTITION BY model_name ORDER BY p DESC, encounter_id, y) AS place,
        count(*) OVER (PARTITION BY model_name) AS n
    FROM usable_scores
)
SELECT
    model_name,
    top_pct,
    round_even(n * top_pct / 100, 0)::BIGINT AS n_top,
    count(*) FILTER (y = 1 AND place <= round_even(n * top_pct / 100, 0)) AS n_caught,
    n_caught / sum(y) AS coverage,
    n_caught / nullif(n_top, 0) AS precision,
    n_caught / nullif(n_top, 0) / avg(y) AS lift
FROM (SELECT *, unnest([10, 20, 30, 40, 50]) AS top_pct FROM placed)
GROUP BY model_name, top_pct, n
HAVING sum(y) > 0
