WITH whole_rows AS (
    SELECT 'encounters' AS table_name, encounter_id, to_json(encounters)::VARCHAR AS whole_row FROM encounters
    UNION ALL
    SELECT 'shift_rows', encounter_id, to_json(shift_rows)::VARCHAR FROM shift_rows
), compared AS (
    SELECT *, count(DISTINCT whole_row) OVER (PARTITION BY table_name, encounter_id) > 1 AS conflicting FROM whole_rows
)
SELECT
    table_name,
    count(*) AS n_rows,
    count(*) - count(DISTINCT whole_row) AS n_identical,
    count(*) - count(encounter_id) AS n_null_ids,
    count(encounter_id) - count(DISTINCT encounter_id) AS n_repeated_ids,
    count(DISTINCT encounter_id) FILTER (conflicting) AS n_conflicting_ids
FROM compared
GROUP BY table_name
