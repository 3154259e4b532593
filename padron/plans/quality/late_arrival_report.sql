WITH arrivals AS (
    SELECT source, loaded_at, SECONDS[loaded_at - event_time] AS delay,
        row_number() OVER (PARTITION BY source, record_id ORDER BY loaded_at, row_id) = 1 AS is_new
    FROM all_rows
)
SELECT source, loaded_at,
    count(*) FILTER (is_new) AS n_new,
    count(*) FILTER (NOT is_new) AS n_repeated,
    count(*) FILTER (is_new AND delay > 14 * 86400) AS n_late,
    count(*) FILTER (is_new AND delay < 0) AS n_future,
    median(delay::DOUBLE) FILTER (is_new) AS median_delay,
    max(delay) FILTER (is_new) AS max_delay
FROM arrivals
GROUP BY ALL
