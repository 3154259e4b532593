WITH RECURSIVE accounts AS (
    SELECT 'member:' || member_id AS account, fecha_nacimiento, FOLD[comuna] AS place, name_key,
        whatsapp
    FROM current_rows
    WHERE source = 'registro' AND member_id IS NOT NULL AND whatsapp <> repeat(whatsapp[1], 9)
        AND whatsapp IN (
            SELECT whatsapp FROM registro_rows GROUP BY ALL HAVING count(DISTINCT member_id) <= 5
        )
),
links(here, there) AS (
    SELECT here, there FROM key_links WHERE era = 'new'
    UNION
    SELECT a.account, b.account
    FROM accounts a JOIN accounts b USING (fecha_nacimiento, place, whatsapp)
    WHERE levenshtein(a.name_key, b.name_key) <= 2
),
related(here, there) AS (
    FROM links WHERE here LIKE 'member:%'
    UNION
    SELECT r.here, l.there FROM related r JOIN links l ON l.here = r.there
)
SELECT substr(here, 8) AS member_id, min(there) AS person_id FROM related GROUP BY ALL
