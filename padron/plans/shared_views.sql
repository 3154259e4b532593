-- The views that the statements beside the jobs are written against, in DuckDB's dialect.
-- They favour the obvious over the fast. Helpers in capitals are spelled out by statements.py.
WITH RECURSIVE
registro_clean AS (
    SELECT row_id, loaded_at, CLEAN[COLUMNS(* EXCLUDE (row_id, loaded_at))] AS "\0" FROM registro
),
talleres_clean AS (
    SELECT row_id, loaded_at, CLEAN[COLUMNS(* EXCLUDE (row_id, loaded_at))] AS "\0" FROM talleres
),
minga_clean AS (
    SELECT row_id, loaded_at, CLEAN[COLUMNS(* EXCLUDE (row_id, loaded_at))] AS "\0" FROM minga
),
zoom_clean AS (
    SELECT row_id, loaded_at, CLEAN[COLUMNS(* EXCLUDE (row_id, loaded_at))] AS "\0" FROM zoom
),

-- Typed rows. Versions of one record share `record_id`.
registro_rows AS (
    SELECT * REPLACE (
            ADDRESS[email] AS email,
            TIME[fecha_nacimiento]::DATE AS fecha_nacimiento,
            PHONE[whatsapp] AS whatsapp,
            FLAG[registro_completo] AS registro_completo,
            FLAG[acepta_terminos] AS acepta_terminos,
            TIME[fecha_creacion] AS fecha_creacion,
            GENDER[genero] AS genero,
            COUNT[cuantas_personas_viven] AS cuantas_personas_viven,
            FLAG[pertenece_comite] AS pertenece_comite,
            TIME[fecha_paso2] AS fecha_paso2,
            FLAG[paso2_completo] AS paso2_completo
        ),
        'registro' AS source,
        TIME[fecha_creacion] AS event_time,
        false AS waiting,
        NAME_KEY[concat_ws(' ', nombre, apellido)] AS name_key,
        coalesce('key ' || member_id, 'row ' || row_id) AS record_id
    FROM registro_clean
),
talleres_rows AS (
    SELECT * REPLACE (ADDRESS[email] AS email, TIME[fecha_inscripcion] AS fecha_inscripcion),
        'talleres' AS source,
        TIME[fecha_inscripcion] AS event_time,
        false AS waiting,
        NAME_KEY[nombre_pantalla] AS name_key,
        coalesce('key ' || formulario_entry_id, 'row ' || row_id) AS record_id,
        [
            {'question': CLEAN[split_part(piece, ':', 1)],
             'answer': CLEAN[substr(piece, instr(piece, ':') + 1)]}
            FOR piece IN string_split(coalesce(preguntas_respuestas, ''), ';')
            IF contains(piece, ':') AND CLEAN[split_part(piece, ':', 1)] IS NOT NULL
        ] AS answers
    FROM talleres_clean
),
minga_rows AS (
    SELECT * EXCLUDE (raw_transcript) REPLACE (
            TIME[fecha_conversacion] AS fecha_conversacion,
            CASE WHEN transcript IS NOT NULL THEN raw_transcript END AS transcript,
            COUNT[num_mensajes] AS num_mensajes,
            ADDRESS[email] AS email,
            COUNT[edad_minga] AS edad_minga,
            FLAG[tiene_propiedad] AS tiene_propiedad,
            FLAG[tiene_subsidio] AS tiene_subsidio,
            AMOUNT[ingresos] AS ingresos,
            AMOUNT[ahorro] AS ahorro
        ),
        'minga' AS source,
        TIME[fecha_conversacion] AS event_time,
        false AS waiting,
        coalesce('key ' || conv_id, 'row ' || row_id) AS record_id
    FROM minga_clean
    JOIN (SELECT row_id, transcript AS raw_transcript FROM minga) USING (row_id)
),
zoom_rows AS (
    SELECT * REPLACE (
            ADDRESS[email] AS email,
            TIME[hora_entrada] AS hora_entrada,
            TIME[hora_salida] AS hora_salida,
            COUNT[duracion_minutos] AS duracion_minutos,
            FLAG[es_invitado] AS es_invitado,
            FLAG[acepta_grabacion] AS acepta_grabacion,
            FLAG[en_sala_espera] AS en_sala_espera
        ),
        'zoom' AS source,
        TIME[hora_entrada] AS event_time,
        FLAG[en_sala_espera] IS TRUE AS waiting,
        CASE WHEN regexp_matches(nombre_zoom, '\([^()]*\)$')
            THEN NAME_KEY[split_part(nombre_zoom, '(', -1)]
            ELSE NAME_KEY[nombre_zoom]
        END AS name_key
    FROM zoom_clean
    JOIN (
        SELECT row_id, dense_rank() OVER (
            ORDER BY nombre_zoom, email, hora_entrada, hora_salida,
                duracion_minutos, es_invitado, acepta_grabacion, en_sala_espera
        )::VARCHAR AS record_id
        FROM zoom
    ) USING (row_id)
),
all_rows AS (
    FROM registro_rows
    UNION ALL BY NAME FROM talleres_rows
    UNION ALL BY NAME FROM minga_rows
    UNION ALL BY NAME FROM zoom_rows
),
current_rows AS (
    FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY source, record_id ORDER BY loaded_at DESC, row_id DESC) = 1
),
activities AS (FROM current_rows WHERE event_time IS NOT NULL AND NOT waiting),

-- Every clean value, and whether it fails to read as its column's kind.
cells AS (
    SELECT source, loaded_at, column_name, value,
        value IS NOT NULL AND CASE
            WHEN column_name = 'email' THEN ADDRESS[value] IS NULL
            WHEN column_name LIKE 'fecha%' OR column_name LIKE 'hora%' THEN TIME[value] IS NULL
            WHEN column_name IN ('ingresos', 'ahorro') THEN AMOUNT[value] IS NULL
            WHEN column_name IN (
                'cuantas_personas_viven', 'num_mensajes', 'edad_minga', 'duracion_minutos'
            ) THEN COUNT[value] IS NULL
            WHEN column_name IN (
                'registro_completo', 'acepta_terminos', 'pertenece_comite', 'paso2_completo',
                'tiene_propiedad', 'tiene_subsidio', 'es_invitado', 'acepta_grabacion',
                'en_sala_espera'
            ) THEN FLAG[value] IS NULL
            ELSE false
        END AS unreadable
    FROM (
        SELECT 'registro' AS source, * FROM registro_clean
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
        UNION ALL SELECT 'talleres', * FROM talleres_clean
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
        UNION ALL SELECT 'minga', * FROM minga_clean
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
        UNION ALL SELECT 'zoom', * FROM zoom_clean
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
    )
),

-- People, who are distinct addresses.
profiles AS (
    SELECT email,
        NEWEST[member_id] AS member_id,
        NEWEST[nombre] AS nombre,
        NEWEST[apellido] AS apellido,
        NEWEST[region] AS region,
        NEWEST[comuna] AS comuna,
        NEWEST[nullif(genero, 'no_especificado')] AS genero,
        NEWEST[fecha_nacimiento] AS fecha_nacimiento,
        NEWEST[fecha_creacion] AS fecha_creacion,
        NEWEST[registro_completo] AS registro_completo,
        NEWEST[acepta_terminos] AS acepta_terminos,
        NEWEST[cuantas_personas_viven] AS cuantas_personas_viven,
        NEWEST[situacion_habitacional] AS situacion_habitacional
    FROM registro_rows
    GROUP BY email
),
people AS (
    SELECT * REPLACE (coalesce(genero, 'no_especificado') AS genero),
        coalesce(FOLD[region], 'sin_region') AS home_region,
        coalesce(FOLD[comuna], 'sin_comuna') AS home_comuna
    FROM (
        SELECT email,
            bool_or(source = 'registro') AS registered,
            bool_or(source = 'talleres') AS enrolled,
            bool_or(source = 'minga') AS chatted,
            bool_or(source = 'zoom' AND NOT waiting) AS attended
        FROM all_rows
        WHERE email IS NOT NULL
        GROUP BY email
    )
    LEFT JOIN profiles USING (email)
),
demographics AS (
    SELECT enrolled, chatted, attended, genero,
        CASE
            WHEN years_old BETWEEN 0 AND 17 THEN '0-17'
            WHEN years_old BETWEEN 18 AND 29 THEN '18-29'
            WHEN years_old BETWEEN 30 AND 44 THEN '30-44'
            WHEN years_old BETWEEN 45 AND 59 THEN '45-59'
            WHEN years_old BETWEEN 60 AND 110 THEN '60-110'
            ELSE 'sin_dato'
        END AS edad,
        CASE
            WHEN cuantas_personas_viven >= 5 THEN '5+'
            WHEN cuantas_personas_viven >= 1 THEN cuantas_personas_viven::VARCHAR
            ELSE 'sin_dato'
        END AS hogar,
        coalesce(FOLD[situacion_habitacional], 'sin_dato') AS situacion_habitacional
    FROM (
        SELECT *,
            2026 - year(fecha_nacimiento) - (dayofyear(fecha_nacimiento) > 1)::INTEGER AS years_old
        FROM people
        WHERE registered
    )
),
placed_activities AS (
    SELECT a.*,
        coalesce(p.home_region, 'sin_region') AS home_region,
        coalesce(p.genero, 'no_especificado') AS profile_gender
    FROM activities a LEFT JOIN people p USING (email)
),

-- Individuals, as of all loads ('new') and as of those before October 2025 ('old').
era_rows AS (
    SELECT era, source, row_id, 'member:' || member_id AS member_key,
        CASE WHEN count(DISTINCT member_id) OVER (PARTITION BY era, email) <= 5
            THEN 'email:' || email
        END AS email_key
    FROM all_rows, (VALUES ('old'), ('new')) eras(era)
    WHERE era = 'new' OR loaded_at < TIMESTAMP '2025-10-01'
),
key_links AS (
    SELECT DISTINCT era, here, there
    FROM era_rows, unnest([member_key, email_key]) a(here), unnest([member_key, email_key]) b(there)
    WHERE here IS NOT NULL AND there IS NOT NULL
),
reachable(era, here, there) AS (
    FROM key_links
    UNION
    SELECT r.era, r.here, l.there FROM reachable r JOIN key_links l ON l.era = r.era AND l.here = r.there
),
key_owners AS (
    SELECT era, here AS tagged_key, min(there) AS person_id, count(*) AS n_keys
    FROM reachable
    GROUP BY ALL
),
row_owners AS (
    SELECT source, row_id, person_id, n_keys
    FROM era_rows r
    LEFT JOIN key_owners k ON k.era = r.era AND tagged_key = coalesce(email_key, member_key)
    WHERE r.era = 'new'
),

-- Attendance.
sessions AS (
    SELECT sesion_id, CLEAN[taller_entry_id] AS taller_entry_id, starts_at, ends_at
    FROM calendario
    WHERE CLEAN[taller_entry_id] IS NOT NULL AND starts_at < ends_at
),
connections AS (
    SELECT row_id, email, hora_entrada, hora_salida FROM activities WHERE hora_salida > hora_entrada
),
shared_time AS (
    SELECT taller_entry_id, email,
        greatest(hora_entrada, starts_at) AS since, least(hora_salida, ends_at) AS till
    FROM connections JOIN sessions ON hora_entrada < ends_at AND starts_at < hora_salida
    WHERE email IS NOT NULL
),
presence AS (
    SELECT taller_entry_id, email,
        sum(greatest(epoch_us(till) - epoch_us(greatest(since, covered_till)), 0)) // 1000000 AS seconds
    FROM (
        SELECT *, max(till) OVER (
            PARTITION BY taller_entry_id, email ORDER BY since, till
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_till
        FROM shared_time
    )
    GROUP BY ALL
),
bookings AS (
    SELECT DISTINCT taller_entry_id, email, true AS booked
    FROM current_rows
    WHERE taller_entry_id IS NOT NULL AND email IS NOT NULL
),
attendance AS (
    SELECT taller_entry_id, email,
        CASE WHEN booked IS NULL THEN 'walk_in' WHEN seconds IS NULL THEN 'no_show' ELSE 'attended' END
            AS status,
        coalesce(seconds, 0)::BIGINT AS seconds_present
    FROM bookings FULL JOIN presence USING (taller_entry_id, email)
    WHERE taller_entry_id IN (SELECT taller_entry_id FROM sessions)
),

responses AS (
    SELECT respuesta_id, ADDRESS[address] AS email, taller_entry_id, enviada_en, respuestas
    FROM (
        SELECT DISTINCT respuesta_id, CLEAN[email] AS address,
            CLEAN[taller_entry_id] AS taller_entry_id, enviada_en, respuestas
        FROM encuestas
    )
)
