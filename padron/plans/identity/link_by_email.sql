SELECT source, row_id, 'email:' || email AS person_id,
    count(email) OVER (PARTITION BY email) AS linked_records,
    if(email IS NULL, 0, count(DISTINCT source) OVER (PARTITION BY email)) AS linked_sources
FROM current_rows
