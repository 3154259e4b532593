WITH signed AS (
    SELECT email, min(event_time) AS signed_at
    FROM activities
    WHERE source = 'registro' AND email IS NOT NULL
    GROUP BY email
),
with_form AS (
    SELECT *, (
        SELECT min(event_time) FROM activities a
        WHERE source = 'talleres' AND a.email = s.email AND event_time >= signed_at
    ) AS enrolled_at
    FROM signed s
),
with_stay AS (
    SELECT *, (
        SELECT min(event_time) FROM activities a
        WHERE source = 'zoom' AND a.email = f.email AND event_time >= enrolled_at
    ) AS attended_at
    FROM with_form f
)
SELECT date_trunc('month', signed_at)::DATE AS cohort,
    count(*) AS signed_up, count(enrolled_at) AS enrolled, count(attended_at) AS attended,
    median(epoch(enrolled_at - signed_at)) AS median_seconds_to_enrol,
    median(epoch(attended_at - enrolled_at)) AS median_seconds_to_attend
FROM with_stay
GROUP BY ALL
