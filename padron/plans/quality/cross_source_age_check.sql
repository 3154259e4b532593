SELECT row_id, email, edad_minga AS stated_age,
    (
        year(event_time) - year(p.fecha_nacimiento)
        - (strftime(event_time, '%m%d') < strftime(p.fecha_nacimiento, '%m%d'))::INTEGER
    )::INTEGER AS registered_age
FROM activities JOIN people p USING (email)
WHERE abs(stated_age - registered_age) > 2
