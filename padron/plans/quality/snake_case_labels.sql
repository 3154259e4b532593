WITH spellings(column_name, spelling) AS (
    SELECT 'rol', rol FROM registro
    UNION ALL SELECT 'proveedor_registro', proveedor_registro FROM registro
    UNION ALL SELECT 'situacion_habitacional', situacion_habitacional FROM registro
    UNION ALL SELECT 'taller_titulo', taller_titulo FROM talleres
    UNION ALL SELECT 'subsidio_recomendado', subsidio_recomendado FROM minga
)
SELECT column_name,
    coalesce(lower(array_to_string(regexp_extract_all(
        regexp_replace(spelling, '([a-z])([A-Z])', '\1 \2', 'g'), '[A-Za-z0-9]+'
    ), '_')), '') AS code,
    count(*) AS n_rows,
    count(DISTINCT spelling) AS n_spellings,
    min(spelling) AS example
FROM spellings
GROUP BY ALL
