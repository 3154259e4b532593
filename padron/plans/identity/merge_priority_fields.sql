SELECT email, field, NEWEST[given] AS value, NEWEST[row_id] AS row_id,
    count(DISTINCT FOLD[given]) AS n_values, n_values > 1 AS conflict
FROM (
    SELECT email, row_id, loaded_at, nombre, apellido, region, comuna,
        nullif(genero, 'no_especificado') AS genero, fecha_nacimiento::VARCHAR AS fecha_nacimiento
    FROM registro_rows
    WHERE email IS NOT NULL
) UNPIVOT (given FOR field IN (nombre, apellido, region, comuna, genero, fecha_nacimiento))
GROUP BY email, field
