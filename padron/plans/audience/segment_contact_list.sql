SELECT email, nombre, apellido, home_region AS region, fecha_creacion
FROM people
WHERE home_region IN ('valle centrico', 'costa brumosa', 'rio anil')
    AND acepta_terminos AND year(fecha_creacion) = 2025 AND enrolled AND NOT attended
