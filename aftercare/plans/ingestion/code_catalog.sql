-- uses: encounter_cells
WITH parsed AS (
    SELECT
        line_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda x: trim(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), ' ')
        ) AS fields
    FROM code_lines
), blocks AS (
    SELECT
        line_no,
        last_value(if(fields[2] = 'description', fields[1], NULL) IGNORE NULLS) OVER (ORDER BY line_no) AS id_column,
        fields[1] AS code,
        fields[2] AS description
    FROM parsed
    WHERE len(fields) >= 2 AND fields[1] <> ''
), used AS (
    SELECT column_name AS id_column, raw_value AS code, count(*) AS n_rows
    FROM encounter_cells
    WHERE column_name IN ('admission_type_id', 'discharge_disposition_id', 'admission_source_id')
    GROUP BY ALL
)
SELECT
    blocks.*,
    coalesce(n_rows, 0) AS n_rows,
    id_column = 'discharge_disposition_id' AND code IN ('11', '13', '14', '19', '20', '21') AS excluded
FROM blocks LEFT JOIN used USING (id_column, code)
WHERE id_column IS NOT NULL AND description <> 'description'
