SELECT email, member_id, nombre, apellido, region, comuna, genero, fecha_nacimiento,
    registered, enrolled, chatted, attended
FROM people
