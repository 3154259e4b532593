WITH entries AS (
    SELECT respuesta_id, place, FOLD[entry.pregunta] AS question, CLEAN[entry.respuesta] AS answer
    FROM (
        SELECT respuesta_id, unnest(respuestas) AS entry, generate_subscripts(respuestas, 1) AS place
        FROM responses
    )
),
ratings AS (
    SELECT respuesta_id,
        arg_max(n, place) FILTER (question = 'satisfaccion' AND n BETWEEN 1 AND 7) AS satisfaction,
        arg_max(n, place) FILTER (question = 'recomendacion' AND n BETWEEN 0 AND 10) AS recommendation
    FROM (SELECT *, COUNT[answer] AS n FROM entries)
    GROUP BY ALL
)
SELECT taller_entry_id, count(*) AS responses,
    count(satisfaction) AS n_satisfaction,
    count(recommendation) AS n_recommendation,
    avg(satisfaction) AS mean_satisfaction,
    100 * avg((recommendation >= 9)::INTEGER - (recommendation <= 6)::INTEGER) AS net_promoter
FROM responses LEFT JOIN ratings USING (respuesta_id)
WHERE taller_entry_id IS NOT NULL
GROUP BY ALL
