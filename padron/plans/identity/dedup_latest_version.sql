WITH contents(source, row_id, loaded_at, record_key, content) AS (
    SELECT 'registro', row_id, loaded_at, member_id, [*COLUMNS(* EXCLUDE (row_id, loaded_at))]
    FROM registro_clean
    UNION ALL
    SELECT 'talleres', row_id, loaded_at, formulario_entry_id, [*COLUMNS(* EXCLUDE (row_id, loaded_at))]
    FROM talleres_clean
    UNION ALL
    SELECT 'minga', row_id, loaded_at, conv_id, [*COLUMNS(* EXCLUDE (row_id, loaded_at))]
    FROM minga_clean
)
SELECT source, NEWEST[row_id] AS row_id, record_key,
    count(*) AS versions, count(DISTINCT content) > 1 AS changed
FROM contents
GROUP BY source, record_key, if(record_key IS NULL, contents.row_id, NULL)
