WITH waited AS (
    SELECT hora_entrada, hora_salida, EXISTS (
        FROM connections c
        WHERE c.email = w.email AND epoch(c.hora_entrada - w.hora_salida) BETWEEN -60 AND 300
    ) AS let_in
    FROM current_rows w
    WHERE waiting AND email IS NOT NULL AND hora_salida >= hora_entrada
)
SELECT hora_entrada::DATE AS day, count(*) AS waits, count(*) FILTER (let_in) AS admitted,
    admitted / waits AS admission_rate,
    median(epoch(hora_salida - hora_entrada)) AS median_wait_seconds
FROM waited
GROUP BY day
