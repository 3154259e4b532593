WITH RECURSIVE clues AS (
    SELECT DISTINCT member_id, unnest([
        ['account', member_id],
        ['address', email],
        ['phone', whatsapp, FOLD[nombre]],
        ['birth', name_key, fecha_nacimiento::VARCHAR]
    ]) AS clue
    FROM registro_rows
    WHERE member_id IS NOT NULL
),
telling AS (
    FROM clues WHERE list_count(clue) = len(clue) QUALIFY count(*) OVER (PARTITION BY clue) <= 5
),
partners AS (
    SELECT DISTINCT a.member_id, b.member_id AS partner FROM telling a JOIN telling b USING (clue)
),
related(member_id, partner) AS (
    FROM partners
    UNION
    SELECT r.member_id, p.partner FROM related r JOIN partners p ON p.member_id = r.partner
)
SELECT member_id, min(partner) AS cluster_id, count(*) AS cluster_size FROM related GROUP BY ALL
