SELECT least(n, 5)::INT AS bucket, count(*) AS n_patients, sum(n)::BIGINT AS n_encounters
FROM (SELECT count(DISTINCT encounter_id) AS n FROM encounters GROUP BY patient_nbr)
GROUP BY ALL
