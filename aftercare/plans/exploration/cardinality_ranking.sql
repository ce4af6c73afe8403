-- uses: encounter_cells
WITH counted AS (
    SELECT column_name, count(DISTINCT nullif(raw_value, '?')) AS n_distinct FROM encounter_cells GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY n_distinct, column_name)::INT AS place,
    CASE WHEN place <= 8 THEN 'lowest' WHEN place >= 45 THEN 'highest' END AS extreme
FROM counted
