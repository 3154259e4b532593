SELECT NEWEST[row_id] AS row_id, count(*) AS copies, min(loaded_at) AS first_loaded_at
FROM zoom_rows
GROUP BY record_id
