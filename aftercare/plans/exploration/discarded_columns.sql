-- uses: encounter_cells
WITH profile AS (
    SELECT
        column_name,
        count(DISTINCT nullif(raw_value, '?')) AS n_values,
        count(*) FILTER (raw_value IN ('Up', 'Down', 'Steady')) AS n_used,
        avg(missing::INT) AS missing_share
    FROM encounter_cells
    WHERE in_cohort
    GROUP BY column_name
), fixed (column_name, reason) AS (
    VALUES
        ('weight', 'Datos ausentes'),
        ('encounter_id', 'Identificador'),
        ('patient_nbr', 'Identificador'),
        ('readmitted', 'Origen del objetivo')
)
SELECT column_name, reason, NULL::BIGINT AS n_used, missing_share FROM fixed JOIN profile USING (column_name)
UNION ALL
SELECT column_name, if(n_values = 1, 'Valor constante', 'Casi constante'), n_used, missing_share
FROM profile
WHERE (n_values = 1 OR n_used BETWEEN 1 AND 99)
    AND column_name IN (
        'metformin', 'repaglinide', 'nateglinide', 'chlorpropamide', 'glimepiride', 'acetohexamide',
        'glipizide', 'glyburide', 'tolbutamide', 'pioglitazone', 'rosiglitazone', 'acarbose', 'miglitol',
        'troglitazone', 'tolazamide', 'examide', 'citoglipton', 'insulin', 'glyburide_metformin',
        'glipizide_metformin', 'glimepiride_pioglitazone', 'metformin_rosiglitazone', 'metformin_pioglitazone'
    )
