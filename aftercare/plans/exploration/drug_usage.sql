-- uses: encounter_cells
SELECT
    column_name,
    count(*) FILTER (raw_value = 'Up') AS n_up,
    count(*) FILTER (raw_value = 'Down') AS n_down,
    count(*) FILTER (raw_value = 'Steady') AS n_steady,
    n_up + n_down + n_steady AS n_used,
    n_used / count(*) AS used_share,
    CASE
        WHEN n_used = 0 THEN 'unused' WHEN n_used <= 50 THEN 'very_rare' WHEN n_used < 100 THEN 'rare' ELSE 'common'
    END AS usage_class
FROM encounter_cells
WHERE in_cohort AND column_name NOT IN ('med_change', 'diabetesmed')
GROUP BY column_name
HAVING bool_and(raw_value IN ('Up', 'Down', 'Steady', 'No')) FILTER (NOT missing)
