WITH monthly AS (
    SELECT DISTINCT email, date_trunc('month', event_time) AS month,
        min(month) OVER (PARTITION BY email) AS cohort
    FROM activities
    WHERE email IS NOT NULL
),
grid AS (
    SELECT cohort, count(DISTINCT email) AS cohort_size,
        unnest(generate_series(cohort, (SELECT max(month) FROM monthly), INTERVAL 1 MONTH)) AS month
    FROM monthly
    GROUP BY cohort
)
SELECT cohort::DATE AS cohort, date_diff('month', cohort, month)::INTEGER AS months_since, cohort_size,
    count(email) AS active_people, active_people / cohort_size AS retention
FROM grid LEFT JOIN monthly USING (cohort, month)
GROUP BY cohort, month, cohort_size
