WITH contacts AS (
    SELECT person_id,
        min(substr(tagged_key, 7)) FILTER (tagged_key LIKE 'email:%') AS email,
        min(substr(tagged_key, 8)) FILTER (tagged_key LIKE 'member:%') AS member_id
    FROM key_owners
    WHERE era = 'new'
    GROUP BY ALL
),
merged AS (
    SELECT person_id, NEWEST[nombre] AS nombre, NEWEST[apellido] AS apellido,
        NEWEST[region] AS region, NEWEST[comuna] AS comuna,
        coalesce(NEWEST[nullif(genero, 'no_especificado')], 'no_especificado') AS genero,
        NEWEST[fecha_nacimiento] AS fecha_nacimiento
    FROM all_rows JOIN row_owners USING (source, row_id)
    GROUP BY person_id
),
counted AS (
    SELECT person_id,
        count(event_time) FILTER (source = 'registro') AS n_registro,
        count(event_time) FILTER (source = 'talleres') AS n_talleres,
        count(event_time) FILTER (source = 'minga') AS n_minga,
        count(event_time) FILTER (source = 'zoom') AS n_zoom,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM row_owners LEFT JOIN activities USING (source, row_id)
    GROUP BY ALL
)
FROM contacts JOIN merged USING (person_id) JOIN counted USING (person_id)
