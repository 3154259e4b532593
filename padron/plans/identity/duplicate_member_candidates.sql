WITH accounts AS (
    SELECT member_id, fecha_nacimiento, FOLD[comuna] AS place, name_key, email, whatsapp
    FROM current_rows
    WHERE source = 'registro'
)
SELECT a.member_id AS left_member_id, b.member_id AS right_member_id,
    levenshtein(a.name_key, b.name_key)::INTEGER AS distance,
    (a.email = b.email) IS TRUE AS same_address,
    (a.whatsapp = b.whatsapp) IS TRUE AS same_phone
FROM accounts a JOIN accounts b USING (fecha_nacimiento, place)
WHERE a.member_id < b.member_id AND distance <= 2
