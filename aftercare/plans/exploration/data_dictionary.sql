-- uses: encounter_cells
WITH counted AS (
    SELECT column_name, raw_value, missing, count(*) AS n FROM encounter_cells GROUP BY ALL
)
SELECT
    column_name,
    column_no,
    semantic_type,
    description,
    known_at <> 'after_discharge' AS available,
    count(raw_value) AS n_distinct,
    sum(if(missing, n, 0))::BIGINT AS n_missing,
    100 * sum(if(missing, n, 0)) / sum(n) AS missing_pct,
    sum(if(raw_value = 'None' AND column_name IN ('a1cresult', 'max_glu_serum'), n, 0))::BIGINT AS n_not_measured,
    count(raw_value) = 1 AS is_constant,
    any_value(raw_value ORDER BY n DESC, raw_value) AS top_value
FROM variable_notes JOIN counted USING (column_name)
GROUP BY ALL
