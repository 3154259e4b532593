WITH earlier AS (
    SELECT email, count(*) AS earlier_rows,
        [
            NEWEST[nombre], NEWEST[apellido], NEWEST[region], NEWEST[comuna],
            coalesce(NEWEST[nullif(genero, 'no_especificado')], 'no_especificado'),
            NEWEST[fecha_nacimiento]::VARCHAR
        ] AS earlier_profile
    FROM all_rows
    WHERE loaded_at < TIMESTAMP '2025-10-01'
    GROUP BY email
)
SELECT email, nombre, apellido, region, comuna, genero, fecha_nacimiento, n_rows,
    CASE
        WHEN earlier_rows IS NULL THEN 'inserted'
        WHEN earlier_rows = n_rows THEN 'untouched'
        ELSE 'updated'
    END AS action,
    earlier_rows IS NOT NULL AND earlier_profile IS DISTINCT FROM
        [nombre, apellido, region, comuna, genero, fecha_nacimiento::VARCHAR] AS profile_changed
FROM people
JOIN (SELECT email, count(*) AS n_rows FROM all_rows GROUP BY ALL) USING (email)
LEFT JOIN earlier USING (email)
