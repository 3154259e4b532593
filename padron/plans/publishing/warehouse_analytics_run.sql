WITH in_period AS (
    SELECT *,
        count(DISTINCT event_time::DATE) OVER (PARTITION BY email) AS active_days,
        NOT EXISTS (
            FROM activities b WHERE b.email = a.email AND b.event_time < TIMESTAMP '2025-10-01'
        ) AS is_new
    FROM placed_activities a
    WHERE event_time >= TIMESTAMP '2025-10-01' AND event_time < TIMESTAMP '2026-01-01'
)
SELECT report, segment, count(*) AS activities, count(DISTINCT email) AS people,
    count(DISTINCT email) FILTER (is_new) AS new_people,
    coalesce(sum(num_mensajes), 0)::BIGINT AS messages,
    coalesce(sum(duracion_minutos), 0)::BIGINT AS minutes,
    median(ingresos::DOUBLE) AS median_income
FROM (
    SELECT *, unnest(['kpi', 'participation', 'geography', 'engagement']) AS report,
        unnest([
            'ALL', source, home_region,
            CASE WHEN email IS NULL THEN 'sin_dato' WHEN active_days = 1 THEN '1'
                WHEN active_days <= 4 THEN '2-4' ELSE '5+' END
        ]) AS segment
    FROM in_period
)
GROUP BY report, segment
