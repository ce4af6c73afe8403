-- One row per cell of the encounters, with the row's label and the cell's number if it is one.
WITH flagged AS (
    SELECT
        COLUMNS(*)::VARCHAR,
        (readmitted IS NOT DISTINCT FROM '<30')::INT AS y,
        coalesce(discharge_disposition_id, '') NOT IN ('11', '13', '14', '19', '20', '21') AS in_cohort
    FROM encounters
)
SELECT
    *,
    coalesce(raw_value, '?') = '?' AS missing,
    try_cast(regexp_extract(raw_value, '^[0-9]{1,9}$') AS BIGINT) AS number
FROM flagged UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (y, in_cohort))))
