WITH counted AS (
    SELECT metric, segment, date_trunc('month', event_time) AS month,
        if(metric = 'active_people', email, row_id::VARCHAR) AS item
    FROM placed_activities,
        unnest([source, 'active_people']) m(metric), unnest([home_region, 'ALL']) s(segment)
)
SELECT DATE '2025-12-01' AS period, metric, segment,
    count(DISTINCT item) FILTER (month = DATE '2025-12-01') AS value,
    count(DISTINCT item) FILTER (month = DATE '2025-11-01') AS previous_value,
    (value - previous_value) / nullif(previous_value, 0) AS change,
    replace(format('{:,}', value), ',', '.') AS value_text
FROM counted
GROUP BY metric, segment
HAVING value + previous_value > 0
