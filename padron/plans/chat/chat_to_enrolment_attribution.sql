SELECT e.row_id, c.row_id AS chat_row_id,
    SECONDS[e.event_time - c.event_time] AS seconds_before,
    FOLD[c.subsidio_recomendado] AS subsidy
FROM (FROM activities WHERE source = 'talleres' AND email IS NOT NULL) e
LEFT JOIN (FROM activities WHERE source = 'minga') c
    ON c.email = e.email AND c.event_time BETWEEN e.event_time - INTERVAL 7 DAY AND e.event_time
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY c.event_time DESC, c.row_id DESC) = 1
