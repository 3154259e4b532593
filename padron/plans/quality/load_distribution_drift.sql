WITH observed AS (
    SELECT source, loaded_at, column_name, number, NULL AS category
    FROM (
        SELECT source, loaded_at, COLUMNS([
            'cuantas_personas_viven', 'num_mensajes', 'edad_minga', 'duracion_minutos',
            'ingresos', 'ahorro'
        ])::DECIMAL(18, 2) AS "\0"
        FROM all_rows
    )
    UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (source, loaded_at))))
    UNION ALL
    SELECT source, loaded_at, column_name, NULL, category
    FROM (
        SELECT source, loaded_at, genero, FOLD[region] AS region,
            FOLD[situacion_habitacional] AS situacion_habitacional,
            FOLD[proveedor_registro] AS proveedor_registro,
            FOLD[formulario_status] AS formulario_status,
            FOLD[subsidio_recomendado] AS subsidio_recomendado,
            FOLD[nacionalidad] AS nacionalidad,
            COLUMNS([
                'registro_completo', 'acepta_terminos', 'pertenece_comite', 'paso2_completo',
                'tiene_propiedad', 'tiene_subsidio', 'es_invitado', 'acepta_grabacion',
                'en_sala_espera'
            ])::VARCHAR AS "\0"
        FROM all_rows
    )
    UNPIVOT (category FOR column_name IN (COLUMNS(* EXCLUDE (source, loaded_at))))
),
samples AS (
    SELECT *, lag(loaded_at) OVER in_time AS previous_loaded_at, lag(n_values) OVER in_time AS n_before
    FROM (SELECT source, loaded_at, column_name, count(*) AS n_values FROM observed GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY source, column_name ORDER BY loaded_at)
),
paired AS (
    SELECT s.*, number, category,
        count(*) FILTER (o.loaded_at = s.loaded_at) AS here,
        count(*) FILTER (o.loaded_at <> s.loaded_at) AS there
    FROM samples s JOIN observed o USING (source, column_name)
    WHERE o.loaded_at IN (s.loaded_at, previous_loaded_at) AND n_before > 0
    GROUP BY ALL
),
measured AS (
    SELECT source, loaded_at, column_name, count(number) > 0 AS is_numeric,
        CASE WHEN count(number) > 0 THEN max(abs(gap)) ELSE sum(
            CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
            + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END
        ) / 2 END AS distance
    FROM (
        SELECT *, here / n_values AS p, there / n_before AS q,
            sum(here) OVER so_far / n_values - sum(there) OVER so_far / n_before AS gap
        FROM paired
        WINDOW so_far AS (PARTITION BY source, loaded_at, column_name ORDER BY number)
    )
    GROUP BY source, loaded_at, column_name
)
SELECT source, loaded_at, column_name, n_values, previous_loaded_at, distance,
    (n_values >= 100 AND n_before >= 100 AND distance > if(is_numeric, 0.2, 0.1) + 1e-9) IS TRUE
        AS alert
FROM samples LEFT JOIN measured USING (source, loaded_at, column_name)
