WITH states AS (
    SELECT formulario_entry_id AS form, loaded_at,
        coalesce(FOLD[formulario_status], 'sin_dato') AS status
    FROM talleres_rows
    WHERE form IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY form, loaded_at)
),
periods AS (
    FROM states
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY form ORDER BY loaded_at)
)
SELECT a.status AS old_status, b.status AS new_status, count(*) AS changes,
    median(SECONDS[b.loaded_at - a.loaded_at] / 86400) AS median_days
FROM periods a ASOF JOIN periods b ON a.form = b.form AND a.loaded_at < b.loaded_at
GROUP BY ALL
