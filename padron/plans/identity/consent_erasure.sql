WITH refusing AS (
    SELECT person_id
    FROM registro_rows JOIN row_owners USING (source, row_id)
    GROUP BY person_id
    HAVING NOT NEWEST[acepta_terminos]
),
owned AS (
    SELECT source, loaded_at, person_id FROM all_rows JOIN row_owners USING (source, row_id)
    UNION ALL
    SELECT 'encuestas', loaded_at, person_id
    FROM (SELECT loaded_at, CLEAN[email] AS address FROM encuestas)
    LEFT JOIN (FROM key_owners WHERE era = 'new') ON tagged_key = 'email:' || ADDRESS[address]
)
SELECT source, loaded_at,
    count(*) - count(r.person_id) AS rows_kept,
    count(r.person_id) AS rows_erased,
    count(DISTINCT r.person_id) AS individuals_erased
FROM owned o LEFT JOIN refusing r ON r.person_id = o.person_id
GROUP BY source, loaded_at
