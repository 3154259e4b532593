WITH led AS (
    SELECT *, SECONDS[first_start - event_time] AS lead_time
    FROM activities
    LEFT JOIN (
        SELECT taller_entry_id, min(starts_at) AS first_start FROM sessions GROUP BY ALL
    ) USING (taller_entry_id)
    WHERE source = 'talleres'
)
SELECT date_trunc('month', event_time)::DATE AS month,
    coalesce(FOLD[formulario_status], 'sin_dato') AS status,
    count(*) AS enrolments,
    count(DISTINCT email) AS people,
    count(DISTINCT taller_entry_id) AS workshops,
    count(member_id) / count(*) AS member_share,
    min(lead_time) AS min_lead, max(lead_time) AS max_lead,
    avg(lead_time) AS mean_lead, median(lead_time::DOUBLE) AS median_lead
FROM led
GROUP BY ALL
