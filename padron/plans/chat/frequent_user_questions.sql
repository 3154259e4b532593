WITH asked AS (
    SELECT month, FOLD[replace(replace(piece, '¿', ''), '?', '')] AS question,
        count(DISTINCT row_id) AS conversations, count(DISTINCT email) AS users
    FROM (
        SELECT row_id, email, date_trunc('month', event_time)::DATE AS month,
            unnest(string_split(preguntas_usuario, '|')) AS piece
        FROM activities
    )
    WHERE question IS NOT NULL
    GROUP BY ALL
)
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY conversations DESC, question)::INTEGER AS "position",
    question, conversations, users
FROM asked
QUALIFY "position" <= 20
