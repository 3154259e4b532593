WITH monthly AS (
    SELECT email, list(DISTINCT date_trunc('month', event_time)) AS active_months
    FROM activities
    WHERE email IS NOT NULL
    GROUP BY email
),
calendar AS (
    SELECT unnest(generate_series(
        min(list_min(active_months)), max(list_max(active_months)), INTERVAL 1 MONTH
    )) AS month
    FROM monthly
),
states AS (
    SELECT month,
        list_contains(active_months, month) AS now_active,
        list_contains(active_months, month - INTERVAL 1 MONTH) AS just_active,
        list_min(active_months) < month AS ever_active
    FROM calendar, monthly
)
SELECT month::DATE AS month,
    count(*) FILTER (now_active) AS active,
    count(*) FILTER (now_active AND NOT ever_active) AS newcomers,
    count(*) FILTER (now_active AND just_active) AS retained,
    count(*) FILTER (now_active AND ever_active AND NOT just_active) AS returned,
    count(*) FILTER (just_active AND NOT now_active) AS lapsed
FROM states
GROUP BY ALL
