SELECT respuesta_id, r.email, r.taller_entry_id, enviada_en AS event_time,
    CASE WHEN r.email IS NULL THEN 'anonymous' WHEN p.email IS NULL THEN 'new' ELSE 'known' END AS link,
    coalesce(home_region, 'sin_region') AS region,
    booked IS TRUE AS was_enrolled,
    coalesce(len([
        entry FOR entry IN respuestas
        IF CLEAN[entry.pregunta] IS NOT NULL AND CLEAN[entry.respuesta] IS NOT NULL
    ]), 0) AS n_answers
FROM responses r
LEFT JOIN people p ON p.email = r.email
LEFT JOIN bookings b ON b.email = r.email AND b.taller_entry_id = r.taller_entry_id
