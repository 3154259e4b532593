SELECT t.* EXCLUDE (loaded_at, source, waiting, name_key, record_id),
    list_sort(list_filter([
        if(c.acepta_terminos IS NOT NULL AND t.acepta_terminos IS NULL, 'acepta_terminos', NULL),
        if(c.cuantas_personas_viven IS NOT NULL AND t.cuantas_personas_viven IS NULL,
            'cuantas_personas_viven', NULL),
        if(c.email IS NOT NULL AND t.email IS NULL, 'email', NULL),
        if(c.fecha_creacion IS NOT NULL AND t.fecha_creacion IS NULL, 'fecha_creacion', NULL),
        if(c.fecha_nacimiento IS NOT NULL AND t.fecha_nacimiento IS NULL, 'fecha_nacimiento', NULL),
        if(c.fecha_paso2 IS NOT NULL AND t.fecha_paso2 IS NULL, 'fecha_paso2', NULL),
        if(c.paso2_completo IS NOT NULL AND t.paso2_completo IS NULL, 'paso2_completo', NULL),
        if(c.pertenece_comite IS NOT NULL AND t.pertenece_comite IS NULL, 'pertenece_comite', NULL),
        if(c.registro_completo IS NOT NULL AND t.registro_completo IS NULL, 'registro_completo', NULL)
    ], lambda name: name IS NOT NULL)) AS parse_errors
FROM registro_rows t JOIN registro_clean c USING (row_id)
