SELECT in_registro, in_talleres, in_minga, in_zoom,
    count(*) AS people, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT bool_or(source = 'registro') AS in_registro, bool_or(source = 'talleres') AS in_talleres,
        bool_or(source = 'minga') AS in_minga, bool_or(source = 'zoom') AS in_zoom
    FROM all_rows
    WHERE email IS NOT NULL
    GROUP BY email
)
GROUP BY in_registro, in_talleres, in_minga, in_zoom
