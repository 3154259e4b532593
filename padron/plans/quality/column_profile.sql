SELECT source, column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    count(*) FILTER (unreadable) AS n_unreadable,
    max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ALL
