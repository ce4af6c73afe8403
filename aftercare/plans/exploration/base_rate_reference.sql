WITH classes AS (
    SELECT
        count(*) FILTER (readmitted = '<30') AS n_positive,
        count(*) - n_positive AS n_negative,
        n_positive / count(*) AS base_rate
    FROM encounters
)
SELECT *, 1 - base_rate AS trivial_accuracy, n_picks * base_rate AS expected_hits
FROM (SELECT unnest([50, 100, 200]) AS n_picks, * FROM classes)
