WITH measured AS (
    SELECT source, loaded_at,
        coalesce(
            duracion_minutos - ceil(epoch(hora_salida - hora_entrada) / 60),
            num_mensajes - len(regexp_extract_all(transcript, '(?m)^(Usuario|Asistente):'))
        ) AS surplus,
        abs(surplus) > if(source = 'zoom', 1, 0) AS is_wrong
    FROM all_rows
    WHERE source IN ('zoom', 'minga')
)
SELECT source, loaded_at, count(surplus) AS checked, count(*) FILTER (is_wrong) AS wrong,
    coalesce(sum(surplus) FILTER (is_wrong), 0)::BIGINT AS excess
FROM measured
GROUP BY ALL
