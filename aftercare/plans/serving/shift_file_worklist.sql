-- uses: scored_forms
SELECT
    file_id,
    row_no,
    row_number() OVER (PARTITION BY file_id ORDER BY p DESC, row_no)::INT AS place,
    encuentro,
    rango_edad,
    servicio_alta,
    time_in_hospital AS dias_estancia,
    number_inpatient AS ingresos_previos,
    resultado_a1c,
    p,
    risk_level,
    place <= coalesce(capacity, 20) AS covered
FROM scored_forms JOIN shift_files USING (file_id)
WHERE history = 'own'
