SELECT kind, value, count(DISTINCT member_id) AS n_members, count(*) AS n_rows, n_members > 5 AS deny
FROM (
    SELECT member_id, email, whatsapp AS phone FROM all_rows WHERE member_id IS NOT NULL
) UNPIVOT (value FOR kind IN (email, phone))
GROUP BY kind, value
HAVING n_members >= 2
