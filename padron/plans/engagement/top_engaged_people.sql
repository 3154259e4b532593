SELECT row_number() OVER (ORDER BY active_days DESC, interactions DESC, email)::INTEGER AS "position",
    email, nombre, apellido, active_days, interactions
FROM people JOIN (
    SELECT email, count(DISTINCT event_time::DATE) AS active_days, count(*) AS interactions
    FROM activities
    GROUP BY ALL
) USING (email)
WHERE registered
QUALIFY "position" <= 100
