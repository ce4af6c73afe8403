-- The non-empty lines of the extracts as lists of fields; the header is row 0.
WITH files AS (
    SELECT
        path,
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda x: x <> '')
            AS lines
    FROM raw_files
    WHERE regexp_matches(path, '(^|/)[^./][^/]*\.csv$')
), numbered AS (
    SELECT path, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM files
)
SELECT
    path,
    row_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
    ) AS fields
FROM numbered
