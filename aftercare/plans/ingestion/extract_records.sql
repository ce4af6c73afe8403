-- The records of the extracts whose header is accepted; those of full width have their fields by name.
-- uses: extract_lines
WITH headers AS (
    SELECT path, fields AS header
    FROM extract_lines
    WHERE row_no = 0 AND list_sort(fields) = (SELECT list_sort(list(column_name)) FROM (DESCRIBE encounters))
)
SELECT path, row_no, CASE WHEN len(fields) = 50 THEN map(header, fields) END AS field
FROM extract_lines JOIN headers USING (path)
WHERE row_no > 0
