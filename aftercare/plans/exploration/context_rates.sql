-- uses: cohort_rows, banded_count_rates
WITH panels AS (
    SELECT 'prior_admissions' AS panel, band AS label, n_rows, n_positive
    FROM banded_count_rates
    WHERE column_name = 'number_inpatient'
    UNION ALL
    SELECT 'specialty', medical_specialty, count(*), sum(y)::BIGINT
    FROM cohort_rows
    WHERE medical_specialty <> '?'
    GROUP BY medical_specialty
    HAVING count(*) >= 500
    UNION ALL
    SELECT 'age', age, count(*), sum(y)::BIGINT
    FROM cohort_rows
    WHERE age IN (
        '[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)', '[70-80)', '[80-90)',
        '[90-100)'
    )
    GROUP BY age
)
SELECT *, n_positive / n_rows AS rate, (SELECT avg(y) FROM cohort_rows) AS base_rate FROM panels
