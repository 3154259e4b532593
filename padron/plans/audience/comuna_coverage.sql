WITH covered AS (
    SELECT comuna_id, FOLD[c.region] AS area,
        count(p.email) AS registered,
        count(*) FILTER (p.attended) AS attended,
        if(hogares > 0, 1000 * count(p.email) / hogares, NULL) AS per_1000_homes
    FROM comunas c
    LEFT JOIN people p ON FOLD[p.region] = FOLD[c.region] AND FOLD[p.comuna] = FOLD[c.comuna]
    GROUP BY comuna_id, c.region, hogares
)
SELECT * EXCLUDE (area),
    if(per_1000_homes IS NULL, NULL, 1 + (
        SELECT count(*) FROM covered o WHERE o.area = c.area AND o.per_1000_homes < c.per_1000_homes
    ))::INTEGER AS need_rank
FROM covered c
