SELECT
    sum(n)::BIGINT AS n_encounters,
    count(*) AS n_patients,
    count(*) FILTER (n = 1) AS n_single,
    count(*) FILTER (n > 1) AS n_multiple,
    max(n) AS max_encounters,
    sum(if(n > 1, n, 0))::BIGINT AS n_repeat_encounters,
    n_repeat_encounters / n_encounters AS repeat_share
FROM (SELECT count(DISTINCT encounter_id) AS n FROM encounters GROUP BY patient_nbr)
