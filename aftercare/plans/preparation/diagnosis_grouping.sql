WITH ranges (clinical_group, low, high) AS (
    VALUES
        ('Neoplasias', 140, 239),
        ('Circulatorio', 390, 459),
        ('Respiratorio', 460, 519),
        ('Digestivo', 520, 579),
        ('Genitourinario', 580, 629),
        ('Musculoesqueletico', 710, 739),
        ('Circulatorio', 785, 785),
        ('Respiratorio', 786, 786),
        ('Digestivo', 787, 787),
        ('Genitourinario', 788, 788),
        ('Lesiones', 800, 999)
), codes AS (
    SELECT
        code,
        count(*) AS n_uses,
        try_cast(regexp_extract(trim(code, ' '), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS number
    FROM (SELECT unnest([coalesce(x, '?') FOR x IN [diag_1, diag_2, diag_3]]) AS code FROM encounters)
    GROUP BY code
)
SELECT
    code,
    n_uses,
    CASE
        WHEN code = '?' THEN 'Sin registro'
        WHEN starts_with(code, '250') THEN 'Diabetes'
        ELSE coalesce(exact.clinical_group, 'Otras')
    END AS forest_group,
    CASE
        WHEN trim(code, ' ') IN ('?', '') THEN 'Desconocido'
        WHEN floor(number) = 250 THEN 'Diabetes'
        ELSE coalesce(whole.clinical_group, 'Otros')
    END AS logistic_group
FROM codes
LEFT JOIN ranges AS exact ON number BETWEEN exact.low AND exact.high
LEFT JOIN ranges AS whole ON floor(number) BETWEEN whole.low AND whole.high
