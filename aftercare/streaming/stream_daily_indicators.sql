-- uses: daily_worklist
SELECT
    unit_id,
    discharge_date,
    count(*) AS n_discharges,
    capacity,
    count(*) FILTER (covered) AS n_covered,
    sum(if(covered, p, 0)) / nullif(sum(p), 0) AS risk_covered,
    count(*) FILTER (risk_level = 'alto' AND NOT covered) AS n_high_uncovered
FROM daily_worklist
GROUP BY ALL
