WITH attendees AS (
    SELECT name_key, count(*) AS n_rows
    FROM zoom_rows
    WHERE email IS NULL AND contains(name_key, ' ')
    GROUP BY ALL
),
best AS (
    SELECT a.name_key, r.member_id, levenshtein(a.name_key, r.name_key) AS distance
    FROM attendees a JOIN registro_rows r
        ON left(a.name_key, 1) = left(r.name_key, 1)
        AND split_part(a.name_key, ' ', -1) = split_part(r.name_key, ' ', -1)
    WHERE r.member_id IS NOT NULL AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY a.name_key)
)
SELECT name_key, n_rows, min(distance)::INTEGER AS distance,
    count(DISTINCT best.member_id) AS n_best,
    if(n_best = 1, min(best.member_id), NULL) AS member_id
FROM attendees LEFT JOIN best USING (name_key)
GROUP BY name_key, n_rows
