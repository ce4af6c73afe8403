WITH members AS (
    SELECT patient_nbr, readmitted, unnest(CASE
        WHEN discharge_disposition_id IN ('11', '19', '20', '21') THEN ['all', 'excluded', 'deceased']
        WHEN discharge_disposition_id IN ('13', '14') THEN ['all', 'excluded', 'hospice']
        ELSE ['all', 'kept']
    END) AS segment
    FROM encounters
)
SELECT
    segment,
    count(patient_nbr) AS n_rows,
    count(DISTINCT patient_nbr) AS n_patients,
    count(*) FILTER (readmitted = '<30') AS n_early,
    count(*) FILTER (readmitted = '>30') AS n_late,
    count(*) FILTER (readmitted = 'NO') AS n_none,
    n_rows - n_early - n_late - n_none AS n_other,
    n_rows / (SELECT count(*) FROM encounters) AS share,
    n_early / nullif(n_rows, 0) AS rate
FROM (SELECT unnest(['all', 'deceased', 'hospice', 'excluded', 'kept']) AS segment) LEFT JOIN members USING (segment)
GROUP BY segment
