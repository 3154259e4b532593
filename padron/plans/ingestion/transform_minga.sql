SELECT t.* EXCLUDE (loaded_at, source, waiting, record_id),
    list_sort(list_filter([
        if(c.ahorro IS NOT NULL AND t.ahorro IS NULL, 'ahorro', NULL),
        if(c.edad_minga IS NOT NULL AND t.edad_minga IS NULL, 'edad_minga', NULL),
        if(c.email IS NOT NULL AND t.email IS NULL, 'email', NULL),
        if(c.fecha_conversacion IS NOT NULL AND t.event_time IS NULL, 'fecha_conversacion', NULL),
        if(c.ingresos IS NOT NULL AND t.ingresos IS NULL, 'ingresos', NULL),
        if(c.num_mensajes IS NOT NULL AND t.num_mensajes IS NULL, 'num_mensajes', NULL),
        if(c.tiene_propiedad IS NOT NULL AND t.tiene_propiedad IS NULL, 'tiene_propiedad', NULL),
        if(c.tiene_subsidio IS NOT NULL AND t.tiene_subsidio IS NULL, 'tiene_subsidio', NULL)
    ], lambda name: name IS NOT NULL)) AS parse_errors
FROM minga_rows t JOIN minga_clean c USING (row_id)
