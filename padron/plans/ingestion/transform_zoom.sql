SELECT t.* EXCLUDE (loaded_at, source, waiting, name_key, record_id),
    list_sort(list_filter([
        if(c.acepta_grabacion IS NOT NULL AND t.acepta_grabacion IS NULL, 'acepta_grabacion', NULL),
        if(c.duracion_minutos IS NOT NULL AND t.duracion_minutos IS NULL, 'duracion_minutos', NULL),
        if(c.email IS NOT NULL AND t.email IS NULL, 'email', NULL),
        if(c.en_sala_espera IS NOT NULL AND t.en_sala_espera IS NULL, 'en_sala_espera', NULL),
        if(c.es_invitado IS NOT NULL AND t.es_invitado IS NULL, 'es_invitado', NULL),
        if(c.hora_entrada IS NOT NULL AND t.hora_entrada IS NULL, 'hora_entrada', NULL),
        if(c.hora_salida IS NOT NULL AND t.hora_salida IS NULL, 'hora_salida', NULL)
    ], lambda name: name IS NOT NULL)) AS parse_errors
FROM zoom_rows t JOIN zoom_clean c USING (row_id)
