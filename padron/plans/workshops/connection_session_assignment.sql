WITH candidates AS (
    SELECT row_id, sesion_id, s.taller_entry_id, coalesce(booked, false) AS booked,
        epoch_us(least(hora_salida, ends_at)) - epoch_us(greatest(hora_entrada, starts_at)) AS micros,
        count(DISTINCT s.taller_entry_id) OVER (PARTITION BY row_id) AS n_workshops
    FROM connections c JOIN sessions s ON hora_entrada < ends_at AND starts_at < hora_salida
    LEFT JOIN bookings b ON b.email = c.email AND b.taller_entry_id = s.taller_entry_id
),
chosen AS (
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY booked DESC, micros DESC, sesion_id) = 1
)
SELECT row_id, sesion_id, taller_entry_id, booked, micros // 1000000 AS seconds,
    coalesce(n_workshops, 0) AS n_workshops
FROM connections LEFT JOIN chosen USING (row_id)
