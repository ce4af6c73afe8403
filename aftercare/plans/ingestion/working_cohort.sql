-- uses: typed_encounters
SELECT *, (readmitted IS NOT DISTINCT FROM '<30')::INT AS y
FROM typed_encounters
WHERE coalesce(discharge_disposition_id, '') NOT IN ('11', '13', '14', '19', '20', '21')
