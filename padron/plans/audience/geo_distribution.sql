SELECT home_region AS region, home_comuna AS comuna, 'comuna' AS level, count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY home_region) AS share_of_parent
FROM people GROUP BY home_region, home_comuna
UNION ALL
SELECT home_region, 'ALL', 'region', count(*), count(*) / sum(count(*)) OVER ()
FROM people GROUP BY home_region
UNION ALL
SELECT 'ALL', 'ALL', 'total', count(*), 1 FROM people HAVING count(*) > 0
