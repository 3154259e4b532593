WITH loads AS (
    SELECT source, loaded_at, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null
    FROM cells
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(n_rows) OVER earlier AS previous_rows, lag(n_null) OVER earlier AS previous_null
    FROM loads
    WINDOW earlier AS (PARTITION BY source, column_name ORDER BY loaded_at)
)
SELECT source, loaded_at, column_name, n_rows, n_null,
    n_null / n_rows AS null_rate,
    previous_rows,
    previous_null / previous_rows AS previous_null_rate,
    (2 * n_rows < previous_rows OR 2 * n_rows > 3 * previous_rows) IS TRUE AS volume_alert,
    (20 * (n_null * previous_rows - previous_null * n_rows) > n_rows * previous_rows) IS TRUE
        AS null_alert
FROM compared
