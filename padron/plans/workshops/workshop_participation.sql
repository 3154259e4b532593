SELECT taller_entry_id,
    count(*) FILTER (status IN ('attended', 'no_show')) AS enrolled,
    count(*) FILTER (status = 'attended') AS attended,
    count(*) FILTER (status = 'no_show') AS no_shows,
    count(*) FILTER (status = 'walk_in') AS walk_ins,
    attended / nullif(enrolled, 0) AS attendance_rate
FROM (SELECT DISTINCT taller_entry_id FROM sessions) LEFT JOIN attendance USING (taller_entry_id)
GROUP BY taller_entry_id
