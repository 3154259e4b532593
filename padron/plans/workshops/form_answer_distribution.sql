WITH given AS (
    SELECT row_id,
        coalesce(FOLD[pair.question], 'sin_dato') AS question,
        coalesce(FOLD[pair.answer], 'sin_dato') AS answer
    FROM (SELECT row_id, unnest(answers) AS pair FROM current_rows)
)
SELECT question, answer, count(*) AS n_answers, count(DISTINCT row_id) AS n_forms,
    count(*) / sum(count(*)) OVER (PARTITION BY question) AS share
FROM given
GROUP BY question, answer
