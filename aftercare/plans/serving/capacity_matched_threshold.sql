-- uses: daily_worklist
WITH days AS (
    SELECT
        unit_id,
        discharge_date,
        capacity,
        threshold_pct::INTEGER AS threshold_pct,
        count(*) AS n_listed,
        count(*) FILTER (p >= (SELECT min(threshold) FROM forest_nodes)) AS n_alerts_served,
        count(*) FILTER (p >= threshold_pct::DOUBLE / 100) AS n_alerts
    FROM (SELECT *, unnest(range(5, 95)) AS threshold_pct FROM daily_worklist)
    GROUP BY 1, 2, 3, 4
), units AS (
    SELECT
        unit_id,
        threshold_pct,
        sum(n_listed)::BIGINT AS n_listed,
        count(*) AS n_days,
        sum(capacity)::BIGINT AS total_capacity,
        sum(n_alerts_served)::BIGINT AS n_alerts_served,
        sum(n_alerts)::BIGINT AS n_alerts,
        count(*) FILTER (days.n_alerts > capacity) AS n_days_over
    FROM days
    GROUP BY 1, 2
), fitting AS (
    SELECT unit_id, threshold_pct, n_alerts, n_days_over
    FROM units
    WHERE n_alerts <= total_capacity
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY threshold_pct) = 1
)
SELECT *
FROM (SELECT DISTINCT unit_id, n_listed, n_days, total_capacity, n_alerts_served FROM units)
LEFT JOIN fitting USING (unit_id)
