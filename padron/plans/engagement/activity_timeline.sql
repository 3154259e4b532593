SELECT source, row_id, email, event_time,
    CASE source
        WHEN 'registro' THEN member_id WHEN 'talleres' THEN taller_entry_id WHEN 'minga' THEN conv_id
    END AS item_id,
    num_mensajes AS messages, duracion_minutos AS minutes
FROM activities
