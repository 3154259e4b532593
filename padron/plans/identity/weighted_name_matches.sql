WITH asked AS (
    SELECT DISTINCT name_key
    FROM all_rows
    WHERE source IN ('zoom', 'talleres') AND name_key IS NOT NULL
        AND email IS NULL AND member_id IS NULL
),
borne AS (
    SELECT DISTINCT member_id, name_key
    FROM registro_rows
    WHERE member_id IS NOT NULL AND name_key IS NOT NULL
),
words AS (
    SELECT DISTINCT name_key, unnest(string_split(name_key, ' ')) AS word
    FROM (FROM asked UNION SELECT name_key FROM borne)
),
weights AS (
    SELECT word, ln(
        1 + (SELECT count(DISTINCT member_id) FROM borne) / greatest(count(DISTINCT member_id), 1)
    ) AS weight
    FROM words LEFT JOIN borne USING (name_key)
    GROUP BY word
),
weighed AS (
    SELECT *, sum(weight) OVER (PARTITION BY name_key) AS total FROM words JOIN weights USING (word)
),
scores AS (
    SELECT asked_key AS name_key, member_id, max(score) AS score
    FROM (
        SELECT a.name_key AS asked_key, b.name_key,
            sum(a.weight) / (max(a.total) + max(b.total) - sum(a.weight)) AS score
        FROM weighed a JOIN weighed b USING (word)
        WHERE a.name_key IN (FROM asked)
        GROUP BY ALL
    )
    JOIN borne USING (name_key)
    WHERE score >= 0.55 - 1e-9
    GROUP BY asked_key, member_id
)
SELECT name_key, count(score) AS n_candidates, max(score) AS similarity,
    CASE WHEN count(*) FILTER (leads) = 1 THEN min(member_id) FILTER (leads) END AS member_id
FROM asked
LEFT JOIN (
    SELECT *, score >= max(score) OVER (PARTITION BY name_key) - 1e-9 AS leads FROM scores
) USING (name_key)
GROUP BY name_key
