SELECT home_region AS region, count(*) AS people,
    count(*) FILTER (registered) AS registered,
    count(*) FILTER (enrolled) AS enrolled,
    count(*) FILTER (chatted) AS chatted,
    count(*) FILTER (attended) AS attended
FROM people
GROUP BY home_region
