-- uses: encounter_cells
WITH counted AS (
    SELECT column_name, coalesce(raw_value, '?') AS raw_value, count(*) AS n_rows
    FROM encounter_cells
    WHERE column_name NOT IN ('encounter_id', 'patient_nbr')
    GROUP BY ALL
)
SELECT
    *,
    n_rows / (SELECT count(*) FROM encounters) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, raw_value) AS place
FROM counted
