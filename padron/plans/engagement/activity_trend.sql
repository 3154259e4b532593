WITH weekly AS (
    SELECT source, email, date_trunc('week', event_time) AS week,
        week = min(week) OVER (PARTITION BY source, email) AS is_first
    FROM activities
),
weeks AS (
    SELECT source, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week
    FROM weekly
    GROUP BY source
),
counts AS (
    SELECT source, week::DATE AS week, count(is_first) AS n_events,
        count(DISTINCT email) AS active_people,
        count(DISTINCT email) FILTER (is_first) AS new_people
    FROM weeks LEFT JOIN weekly USING (source, week)
    GROUP BY ALL
)
SELECT *,
    n_events - lag(n_events) OVER (PARTITION BY source ORDER BY week) AS change,
    sum(n_events) OVER (PARTITION BY source ORDER BY week)::BIGINT AS running_total,
    avg(n_events) OVER (PARTITION BY source ORDER BY week ROWS 2 PRECEDING) AS moving_mean
FROM counts
