-- uses: extract_lines, extract_records
WITH files AS (
    SELECT
        path,
        declared_rows,
        coalesce(max(row_no), 0) AS n_records,
        coalesce(any_value(fields) FILTER (row_no = 0), []) AS header
    FROM raw_files LEFT JOIN extract_lines USING (path)
    WHERE regexp_matches(path, '(^|/)[^./][^/]*\.csv$')
    GROUP BY ALL
), checked AS (
    SELECT path, field, unnest([
        'a1cresult', 'max_glu_serum',
        'time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications', 'number_outpatient',
        'number_emergency', 'number_inpatient', 'number_diagnoses'
    ]) AS name
    FROM extract_records
)
SELECT path, 'rows' AS check_name, n_records AS n_found FROM files WHERE declared_rows <> n_records
UNION ALL
SELECT path, 'columns', len(header)
FROM files
WHERE list_sort(header) <> (SELECT list_sort(list(column_name)) FROM (DESCRIBE encounters))
UNION ALL
SELECT path, 'width', count(*) FROM extract_records WHERE field IS NULL GROUP BY path
UNION ALL
SELECT path, name, count(*)
FROM checked
WHERE if(name IN ('a1cresult', 'max_glu_serum'), field[name] = '?', NOT regexp_full_match(field[name], '[0-9]{1,9}'))
GROUP BY path, name
