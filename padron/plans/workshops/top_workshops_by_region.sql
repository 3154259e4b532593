WITH titles AS (
    SELECT taller_entry_id, first(taller_titulo ORDER BY n DESC, taller_titulo) AS title
    FROM (
        SELECT taller_entry_id, taller_titulo, count(*) AS n
        FROM current_rows
        WHERE email IS NOT NULL AND taller_titulo IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
demand AS (
    SELECT home_region AS region, taller_entry_id, count(*) AS people
    FROM bookings JOIN people USING (email)
    GROUP BY ALL
)
SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY people DESC, taller_entry_id)::INTEGER AS "position",
    taller_entry_id, title, people
FROM demand LEFT JOIN titles USING (taller_entry_id)
QUALIFY "position" <= 5
