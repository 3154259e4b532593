WITH flagged AS (
    SELECT *, hora_entrada > max(hora_salida) OVER (
        PARTITION BY email ORDER BY hora_entrada, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM connections
    WHERE email IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY email ORDER BY hora_entrada, row_id) AS stretch
    FROM flagged
)
SELECT email, sum(n)::BIGINT AS connections, count(*) AS stretches,
    sum(span)::BIGINT AS seconds_present, max(span) AS longest_seconds
FROM (
    SELECT email, count(*) AS n, SECONDS[max(hora_salida) - min(hora_entrada)] AS span
    FROM numbered
    GROUP BY email, stretch
)
GROUP BY email
