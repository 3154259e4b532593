SELECT source, coalesce(strftime(event_time, '%Y-%m'), 'sin_fecha') AS month,
    count(*) AS records, count(DISTINCT email) AS people,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM current_rows
GROUP BY ALL
