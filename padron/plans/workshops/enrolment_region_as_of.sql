WITH placed AS (
    SELECT member_id, loaded_at, row_id, FOLD[region] AS place FROM registro_rows
),
forms AS (
    SELECT member_id, row_id AS form_row, loaded_at AS form_loaded_at
    FROM current_rows
    WHERE source = 'talleres' AND member_id IS NOT NULL
)
SELECT region_then, region_now, count(*) AS enrolments, count(DISTINCT member_id) AS members
FROM (
    SELECT member_id,
        coalesce(NEWEST[if(loaded_at <= form_loaded_at, place, NULL)], 'sin_region') AS region_then,
        coalesce(NEWEST[place], 'sin_region') AS region_now
    FROM forms LEFT JOIN placed USING (member_id)
    GROUP BY member_id, form_row
)
GROUP BY ALL
