SELECT spelling, GENDER[spelling] AS genero,
    GENDER[spelling] <> 'no_especificado' OR spelling IN ('no_especificado', '') AS in_lookup,
    count(*) AS n_rows
FROM (SELECT coalesce(lower(genero), '') AS spelling FROM registro_clean)
GROUP BY spelling
