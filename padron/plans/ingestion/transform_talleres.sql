SELECT t.* EXCLUDE (loaded_at, source, waiting, name_key, record_id, preguntas_respuestas, event_time),
    event_time,
    list_filter([
        if(c.email IS NOT NULL AND t.email IS NULL, 'email', NULL),
        if(c.fecha_inscripcion IS NOT NULL AND t.fecha_inscripcion IS NULL, 'fecha_inscripcion', NULL)
    ], lambda name: name IS NOT NULL) AS parse_errors
FROM talleres_rows t JOIN talleres_clean c USING (row_id)
