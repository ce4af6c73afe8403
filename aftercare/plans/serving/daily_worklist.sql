-- uses: stream_discharge_upsert
WITH declared AS (
    SELECT unit_id, discharge_date, last(capacity ORDER BY declared_at, declaration_id) AS declared
    FROM unit_capacity
    WHERE capacity >= 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n_versions, declared),
    row_number() OVER (PARTITION BY unit_id, discharge_date ORDER BY p DESC, encounter_id) AS place,
    row_number() OVER (PARTITION BY unit_id, discharge_date, servicio_alta ORDER BY p DESC, encounter_id)
        AS service_place,
    coalesce(declared, 20) AS capacity,
    place <= capacity AS covered
FROM stream_discharge_upsert LEFT JOIN declared USING (unit_id, discharge_date)
