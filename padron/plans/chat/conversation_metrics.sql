SELECT coalesce(FOLD[subsidio_recomendado], 'sin_dato') AS subsidy,
    count(*) AS conversations,
    count(DISTINCT email) AS users,
    coalesce(sum(num_mensajes), 0)::BIGINT AS messages,
    avg(num_mensajes) AS mean_messages,
    median(ingresos::DOUBLE) AS median_income,
    median(ahorro::DOUBLE) AS median_savings
FROM current_rows
WHERE source = 'minga'
GROUP BY ALL
