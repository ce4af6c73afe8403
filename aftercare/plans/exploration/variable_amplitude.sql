-- uses: banded_count_rates, context_rates, diagnosis_group_rates
WITH rates AS (
    SELECT column_name, rate FROM banded_count_rates
    UNION ALL
    SELECT 'medical_specialty', rate FROM context_rates WHERE panel = 'specialty'
    UNION ALL
    SELECT 'age', rate FROM context_rates WHERE panel = 'age' AND label >= '[50-60)'
    UNION ALL
    SELECT 'diag_1', rate FROM diagnosis_group_rates
)
SELECT
    column_name,
    count(*) AS n_groups,
    min(rate) AS min_rate,
    max(rate) AS max_rate,
    max_rate - min_rate AS amplitude,
    row_number() OVER (ORDER BY amplitude DESC, column_name)::INT AS place
FROM rates
GROUP BY column_name
