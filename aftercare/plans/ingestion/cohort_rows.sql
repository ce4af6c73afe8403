-- The raw encounters without deaths and hospice discharges, with the label.
SELECT *, (readmitted IS NOT DISTINCT FROM '<30')::INT AS y
FROM encounters
WHERE coalesce(discharge_disposition_id, '') NOT IN ('11', '13', '14', '19', '20', '21')
