SELECT coalesce(s, 'ALL') AS source, coalesce(m, 'ALL') AS month,
    coalesce(r, 'ALL') AS region, coalesce(g, 'ALL') AS genero,
    count(*) AS activities, count(DISTINCT email) AS people
FROM (
    SELECT source AS s, strftime(event_time, '%Y-%m') AS m, home_region AS r, profile_gender AS g, email
    FROM placed_activities
)
GROUP BY CUBE (s, m, r, g)
HAVING count(*) > 0
