-- uses: code_catalog
WITH described AS (
    SELECT code, nullif(nullif(arg_max(description, line_no), ''), 'NULL') AS text
    FROM code_catalog
    WHERE id_column = 'discharge_disposition_id'
    GROUP BY code
)
SELECT
    discharge_disposition_id,
    coalesce(text, 'Sin descripcion') AS description,
    count(*) AS n_rows,
    count(*) FILTER (readmitted = '<30') AS n_positive,
    n_positive / n_rows AS rate,
    discharge_disposition_id IN ('11', '13', '14', '19', '20', '21') AS excluded
FROM encounters LEFT JOIN described ON code = discharge_disposition_id
WHERE discharge_disposition_id <> '?'
GROUP BY 1, 2
HAVING n_rows >= 350
