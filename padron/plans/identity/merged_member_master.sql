WITH RECURSIVE confirmed AS (
    SELECT 'member:' || least(a.member_id, b.member_id) AS one,
        'member:' || greatest(a.member_id, b.member_id) AS other
    FROM match_reviews
    JOIN registro_rows a ON a.row_id = left_row_id AND a.member_id IS NOT NULL
    JOIN registro_rows b ON b.row_id = right_row_id AND b.member_id IS NOT NULL
    WHERE is_match IS NOT NULL
    GROUP BY ALL
    HAVING first(is_match ORDER BY reviewed_at DESC NULLS LAST, pair_id DESC)
),
links(here, there) AS (
    SELECT here, there FROM key_links WHERE era = 'new'
    UNION SELECT one, other FROM confirmed
    UNION SELECT other, one FROM confirmed
),
related(here, there) AS (
    FROM links
    UNION
    SELECT r.here, l.there FROM related r JOIN links l ON l.here = r.there
),
humans AS (SELECT here AS individual, min(there) AS human FROM related GROUP BY ALL)
SELECT human AS person_id, count(DISTINCT member_id) AS n_accounts,
    count(DISTINCT individual) AS n_groups,
    NEWEST[nombre] AS nombre, NEWEST[apellido] AS apellido,
    NEWEST[region] AS region, NEWEST[comuna] AS comuna,
    coalesce(NEWEST[nullif(genero, 'no_especificado')], 'no_especificado') AS genero,
    NEWEST[fecha_nacimiento] AS fecha_nacimiento, count(is_activity) AS n_activities
FROM all_rows
JOIN row_owners o USING (source, row_id)
JOIN humans ON individual = o.person_id
LEFT JOIN (SELECT source, row_id, true AS is_activity FROM activities) USING (source, row_id)
GROUP BY human
