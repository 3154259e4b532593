SELECT email, count(*) AS interactions,
    count(DISTINCT event_time::DATE) AS active_days,
    count(DISTINCT source) AS sources_used,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    (DATE '2026-01-01' - max(event_time)::DATE)::INTEGER AS days_since_last,
    coalesce(sum(num_mensajes), 0)::BIGINT AS messages,
    coalesce(sum(duracion_minutos), 0)::BIGINT AS minutes
FROM activities
WHERE email IS NOT NULL AND event_time < TIMESTAMP '2026-01-01'
GROUP BY email
