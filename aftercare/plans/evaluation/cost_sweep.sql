-- uses: threshold_sweep
SELECT
    model_name,
    threshold_pct,
    fp,
    fn,
    fp::DOUBLE AS cost_fp,
    5 * fn::DOUBLE AS cost_fn,
    cost_fp + cost_fn AS total_cost,
    row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold_pct) = 1 AS is_cheapest
FROM threshold_sweep
