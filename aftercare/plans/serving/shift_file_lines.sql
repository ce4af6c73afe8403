-- The non-empty lines of the uploads as lists of fields; the header is row 0.
WITH files AS (
    SELECT
        file_id,
        list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda x: x <> '')
            AS lines
    FROM shift_files
), parsed AS (
    SELECT
        file_id,
        row_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
        ) AS fields
    FROM (SELECT file_id, generate_subscripts(lines, 1)::INT - 1 AS row_no, unnest(lines) AS line FROM files)
)
SELECT
    *,
    list_bool_and([len(list_filter(header, lambda x: x = name)) = 1 FOR name IN [
        'rango_edad', 'tipo_admision', 'servicio_alta', 'dias_estancia', 'num_diagnosticos', 'num_medicamentos',
        'ingresos_previos', 'urgencias_previas', 'resultado_a1c', 'cambio_medicacion'
    ]]) AS accepted
FROM (SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY row_no) AS header FROM parsed)
