-- uses: manifest_write
WITH stripped AS (
    SELECT line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS line FROM manifest_lines
), listed AS (
    SELECT
        substr(line, strpos(line, '  ') + 2) AS path,
        arg_max(left(line, strpos(line, '  ') - 1), line_no) AS expected
    FROM stripped
    WHERE NOT starts_with(line, '#') AND contains(line, '  ')
    GROUP BY ALL
)
SELECT
    path,
    expected,
    sha256 AS actual,
    CASE
        WHEN sha256 IS NULL THEN 'FALTA'
        WHEN expected IS NULL THEN 'SIN REGISTRAR'
        WHEN expected = sha256 THEN 'OK'
        ELSE 'NO COINCIDE'
    END AS status
FROM listed FULL JOIN manifest_write USING (path)
