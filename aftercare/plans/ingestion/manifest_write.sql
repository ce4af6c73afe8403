SELECT
    path,
    sha256(content) AS sha256,
    sha256(content) || '  ' || path AS line,
    row_number() OVER (ORDER BY path) AS entry_no
FROM raw_files
WHERE NOT starts_with(string_split(path, '/')[-1], '.')
