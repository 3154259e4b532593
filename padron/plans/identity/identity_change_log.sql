WITH members AS (
    SELECT substr(tagged_key, 8) AS member_id,
        min(person_id) FILTER (era = 'old') AS old_person_id,
        min(person_id) FILTER (era = 'new') AS new_person_id
    FROM key_owners
    WHERE tagged_key LIKE 'member:%'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN old_person_id IS NULL THEN 'new'
        WHEN count(DISTINCT new_person_id) OVER (PARTITION BY old_person_id) > 1 THEN 'split'
        WHEN count(DISTINCT old_person_id) OVER (PARTITION BY new_person_id) > 1 THEN 'merged'
        WHEN old_person_id <> new_person_id THEN 'renamed'
        ELSE 'same'
    END AS change
FROM members
