WITH recent AS (
    SELECT email FROM activities
    WHERE event_time >= TIMESTAMP '2025-12-02' AND event_time < TIMESTAMP '2026-01-01'
),
counts AS (
    SELECT DATE '2026-01-01' AS as_of, count(*) AS people,
        count(*) FILTER (registered) AS registered,
        count(*) FILTER (registro_completo) AS complete,
        count(*) FILTER (enrolled) AS enrolled,
        count(*) FILTER (chatted) AS chatted,
        count(*) FILTER (attended) AS attended,
        count(*) FILTER (email IN (FROM recent)) AS active_30d
    FROM people
)
SELECT *,
    complete / nullif(registered, 0) AS completion_rate,
    enrolled / nullif(people, 0) AS enrolment_rate,
    chatted / nullif(people, 0) AS chat_rate,
    attended / nullif(people, 0) AS attendance_rate,
    active_30d / nullif(people, 0) AS active_rate
FROM counts
