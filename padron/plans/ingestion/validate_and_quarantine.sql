SELECT source, row_id,
    list_sort(list_filter([
        if(record_id LIKE 'row %', 'missing_key', NULL),
        if(event_time IS NULL, 'missing_time', NULL),
        if(event_time > loaded_at, 'future_time', NULL),
        if(regexp_matches(member_id, '[^0-9]'), 'bad_member_id', NULL),
        if(FOLD[formulario_status] NOT IN ('confirmada', 'pendiente', 'cancelada'), 'bad_status', NULL),
        if(cuantas_personas_viven NOT BETWEEN 1 AND 30 OR edad_minga > 120, 'out_of_range', NULL),
        if(hora_salida < hora_entrada OR fecha_paso2 < fecha_creacion, 'bad_order', NULL)
    ], lambda name: name IS NOT NULL)) AS failed_rules
FROM all_rows
WHERE len(failed_rules) > 0
