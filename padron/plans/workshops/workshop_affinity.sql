WITH audiences AS (SELECT *, count(*) OVER (PARTITION BY taller_entry_id) AS n FROM bookings),
alike AS (
    SELECT a.taller_entry_id, b.taller_entry_id AS other_id, count(*) AS shared_people,
        count(*) / (a.n + b.n - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.email = b.email AND a.taller_entry_id <> b.taller_entry_id
    GROUP BY a.taller_entry_id, b.taller_entry_id, a.n, b.n
)
SELECT taller_entry_id,
    row_number() OVER (PARTITION BY taller_entry_id ORDER BY similarity DESC, other_id)::INTEGER
        AS "position",
    other_id, shared_people, similarity
FROM alike
WHERE shared_people >= 2
QUALIFY "position" <= 5
