-- uses: cohort_rows, encounter_cells
WITH bands (column_name, band, band_no, low, high) AS (
    VALUES
        ('number_inpatient', '0', 0, 0, 0),
        ('number_inpatient', '1', 1, 1, 1),
        ('number_inpatient', '2', 2, 2, 2),
        ('number_inpatient', '3-4', 3, 3, 4),
        ('number_inpatient', '5 o mas', 4, 5, 1000),
        ('number_emergency', '0', 0, 0, 0),
        ('number_emergency', '1', 1, 1, 1),
        ('number_emergency', '2', 2, 2, 2),
        ('number_emergency', '3 o mas', 3, 3, 1000),
        ('time_in_hospital', '1-2', 0, 1, 2),
        ('time_in_hospital', '3-4', 1, 3, 4),
        ('time_in_hospital', '5-7', 2, 5, 7),
        ('time_in_hospital', '8-14', 3, 8, 14),
        ('num_medications', '1-10', 0, 1, 10),
        ('num_medications', '11-15', 1, 11, 15),
        ('num_medications', '16-20', 2, 16, 20),
        ('num_medications', '21 o mas', 3, 21, 81)
)
SELECT
    column_name,
    band,
    band_no,
    count(*) AS n_rows,
    sum(y)::BIGINT AS n_positive,
    avg(y) AS rate,
    avg(y) - (SELECT avg(y) FROM cohort_rows) AS difference
FROM encounter_cells JOIN bands USING (column_name)
WHERE in_cohort AND number BETWEEN low AND high
GROUP BY column_name, band, band_no
