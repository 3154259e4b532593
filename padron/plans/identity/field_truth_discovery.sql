WITH RECURSIVE claims AS (
    SELECT email, field, channel, NEWEST[value] AS value, max((loaded_at, row_id)) AS recency
    FROM (
        SELECT email, loaded_at, row_id, coalesce(FOLD[proveedor_registro], 'sin_dato') AS channel,
            FOLD[nombre] AS nombre, FOLD[apellido] AS apellido,
            FOLD[region] AS region, FOLD[comuna] AS comuna,
            nullif(genero, 'no_especificado') AS genero,
            fecha_nacimiento::VARCHAR AS fecha_nacimiento
        FROM registro_rows
        WHERE email IS NOT NULL
        QUALIFY count(DISTINCT member_id) OVER (PARTITION BY email) <= 5
    )
    UNPIVOT (value FOR field IN (nombre, apellido, region, comuna, genero, fecha_nacimiento))
    GROUP BY email, field, channel
),
learned(step, channel, reliability) AS (
    SELECT DISTINCT 0, channel, 0.5::DOUBLE FROM claims
    UNION ALL
    SELECT step + 1, channel,
        CASE WHEN channel = 'sin_dato' THEN 0.5 ELSE
            (1 + coalesce(sum(confidence) FILTER (contested), 0)) / (2 + count(*) FILTER (contested))
        END
    FROM (
        SELECT step, channel, count(*) OVER (PARTITION BY email, field) > 1 AS contested,
            sum(reliability) OVER (PARTITION BY email, field, value)
                / sum(reliability) OVER (PARTITION BY email, field) AS confidence
        FROM claims JOIN learned USING (channel)
        WHERE step < 20
    )
    GROUP BY step, channel
),
judged AS (
    SELECT email, field, value, max(recency) AS recency, max(reliability) AS best,
        sum(reliability) / sum(sum(reliability)) OVER (PARTITION BY email, field) AS confidence
    FROM claims JOIN learned USING (channel)
    WHERE step = 20
    GROUP BY email, field, value
)
SELECT email, field, value, confidence, best AS reliability
FROM (FROM judged QUALIFY confidence >= max(confidence) OVER (PARTITION BY email, field) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY email, field ORDER BY recency DESC) = 1
