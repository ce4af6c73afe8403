-- All submitted and uploaded forms with their model columns, each null where its field is bad.
-- uses: shift_file_lines
WITH forms AS (
    SELECT DISTINCT * FROM shift_rows
    UNION ALL BY NAME
    SELECT
        file_id,
        row_no,
        fields[list_position(header, 'encuentro')] AS encuentro,
        fields[list_position(header, 'rango_edad')] AS rango_edad,
        fields[list_position(header, 'tipo_admision')] AS tipo_admision,
        fields[list_position(header, 'servicio_alta')] AS servicio_alta,
        fields[list_position(header, 'dias_estancia')] AS dias_estancia,
        fields[list_position(header, 'num_diagnosticos')] AS num_diagnosticos,
        fields[list_position(header, 'num_medicamentos')] AS num_medicamentos,
        fields[list_position(header, 'ingresos_previos')] AS ingresos_previos,
        fields[list_position(header, 'urgencias_previas')] AS urgencias_previas,
        fields[list_position(header, 'resultado_a1c')] AS resultado_a1c,
        fields[list_position(header, 'cambio_medicacion')] AS cambio_medicacion
    FROM shift_file_lines
    WHERE accepted AND row_no > 0 AND len(fields) = len(header)
)
SELECT
    *,
    if(rango_edad IN (
        '[0-10)', '[10-20)', '[20-30)', '[30-40)', '[40-50)', '[50-60)', '[60-70)', '[70-80)', '[80-90)',
        '[90-100)'
    ), rango_edad, NULL) AS age,
    list_position(['Emergency', 'Urgent', 'Elective', 'Newborn', 'Not Available'], tipo_admision)::VARCHAR
        AS admission_type_id,
    servicio_alta AS medical_specialty,
    nullif(try_cast(regexp_extract(dias_estancia, '^[0-9]{1,9}$') AS BIGINT), 0) AS time_in_hospital,
    nullif(try_cast(regexp_extract(num_diagnosticos, '^[0-9]{1,9}$') AS BIGINT), 0) AS number_diagnoses,
    try_cast(regexp_extract(num_medicamentos, '^[0-9]{1,9}$') AS BIGINT) AS num_medications,
    try_cast(regexp_extract(ingresos_previos, '^[0-9]{1,9}$') AS BIGINT) AS number_inpatient,
    try_cast(regexp_extract(urgencias_previas, '^[0-9]{1,9}$') AS BIGINT) AS number_emergency,
    (MAP {'No medido': 'None', 'Norm': 'Norm', '>7': '>7', '>8': '>8'})[resultado_a1c] AS a1cresult,
    (MAP {'Sí': 'Ch', 'No': 'No'})[cambio_medicacion] AS med_change,
    list_where(
        [
            'rango_edad', 'tipo_admision', 'servicio_alta', 'dias_estancia', 'num_diagnosticos', 'num_medicamentos',
            'ingresos_previos', 'urgencias_previas', 'resultado_a1c', 'cambio_medicacion'
        ],
        [
            age IS NULL, admission_type_id IS NULL, medical_specialty IS NULL, time_in_hospital IS NULL,
            number_diagnoses IS NULL, num_medications IS NULL, number_inpatient IS NULL, number_emergency IS NULL,
            a1cresult IS NULL, med_change IS NULL
        ]
    ) AS bad_fields,
    len(bad_fields) = 0 AS valid
FROM forms
