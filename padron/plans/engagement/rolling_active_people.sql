WITH daily AS (SELECT DISTINCT email, event_time::DATE AS seen FROM activities WHERE email IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT day,
    count(DISTINCT email) FILTER (seen = day) AS active_1d,
    count(DISTINCT email) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT email) AS active_30d,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN daily ON seen BETWEEN day - 29 AND day
GROUP BY day
