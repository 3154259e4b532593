WITH states AS (
    SELECT member_id, loaded_at, email, FOLD[region] AS region, FOLD[comuna] AS comuna, genero
    FROM registro_rows
    WHERE member_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY member_id, loaded_at)
),
changes AS (
    FROM states
    QUALIFY [email, region, comuna, genero] IS DISTINCT FROM
        lag([email, region, comuna, genero]) OVER (PARTITION BY member_id ORDER BY loaded_at)
)
SELECT member_id, (row_number() OVER by_load)::INTEGER AS version, email, region, comuna, genero,
    loaded_at AS valid_from, lead(loaded_at) OVER by_load AS valid_to
FROM changes
WINDOW by_load AS (PARTITION BY member_id ORDER BY loaded_at)
