-- uses: shift_file_lines, shift_file_worklist
WITH files AS (
    SELECT
        file_id,
        coalesce(bool_or(accepted), false) AS accepted,
        coalesce(max(row_no), 0)::BIGINT AS n_records,
        coalesce(capacity, 20) AS capacity
    FROM shift_files LEFT JOIN shift_file_lines USING (file_id)
    GROUP BY ALL
)
SELECT
    file_id,
    accepted,
    n_records,
    count(p) AS n_scored,
    n_records - count(p) AS n_failed,
    capacity,
    count(*) FILTER (covered) AS n_covered,
    sum(if(covered, p, 0)) / nullif(sum(p), 0) AS risk_covered,
    count(*) FILTER (risk_level = 'alto' AND NOT covered) AS n_high_uncovered
FROM files LEFT JOIN shift_file_worklist USING (file_id)
GROUP BY file_id, accepted, n_records, capacity
