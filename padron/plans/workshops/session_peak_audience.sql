WITH present AS (
    SELECT sesion_id, greatest(hora_entrada, starts_at) AS since, hora_salida
    FROM sessions JOIN connections ON hora_entrada < ends_at AND starts_at < hora_salida
),
levels AS (
    SELECT i.sesion_id, i.since, count(*) AS n
    FROM (SELECT DISTINCT sesion_id, since FROM present) i
    JOIN present p ON p.sesion_id = i.sesion_id AND p.since <= i.since AND i.since < p.hora_salida
    GROUP BY ALL
)
SELECT sesion_id,
    (SELECT count(*) FROM present p WHERE p.sesion_id = s.sesion_id) AS connections,
    coalesce(max(n), 0) AS peak,
    first(since ORDER BY n DESC, since) AS peak_at
FROM sessions s LEFT JOIN levels USING (sesion_id)
GROUP BY sesion_id
