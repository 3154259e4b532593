SELECT date_trunc('month', event_time)::DATE AS month,
    coalesce(FOLD[proveedor_registro], 'sin_dato') AS provider,
    count(*) AS accounts,
    count(*) FILTER (paso2_completo) AS step2_done,
    count(*) FILTER (registro_completo) AS complete,
    complete / accounts AS completion_rate,
    median(epoch(fecha_paso2 - event_time)) FILTER (paso2_completo AND fecha_paso2 >= event_time)
        AS median_seconds_to_step2
FROM activities
WHERE source = 'registro'
GROUP BY month, provider
