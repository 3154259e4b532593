SELECT source, column_name,
    row_number() OVER (PARTITION BY source, column_name ORDER BY n_rows DESC, value)::INTEGER
        AS "position",
    value, n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY source, column_name) AS share
FROM (SELECT source, column_name, value, count(*) AS n_rows FROM cells WHERE unreadable GROUP BY ALL)
QUALIFY "position" <= 5
