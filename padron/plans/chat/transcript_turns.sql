WITH lines AS (
    SELECT row_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT row_id, string_split(transcript, chr(10)) AS pieces FROM current_rows)
),
numbered AS (
    SELECT *, count(*) FILTER (line LIKE 'Usuario:%' OR line LIKE 'Asistente:%')
        OVER (PARTITION BY row_id ORDER BY place)::INTEGER AS turn
    FROM lines
)
SELECT row_id, turn, lower(split_part(said, ':', 1)) AS speaker,
    CLEAN[substr(said, instr(said, ':') + 1)] AS message
FROM (SELECT row_id, turn, string_agg(line, ' ' ORDER BY place) AS said FROM numbered GROUP BY ALL)
WHERE turn > 0
