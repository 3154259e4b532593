WITH sums AS (
    SELECT date_trunc('month', event_time)::DATE AS month, home_region AS region,
        100 * count(*)::HUGEINT AS conversations,
        (100 * coalesce(sum(ingresos), 0))::HUGEINT AS income,
        (100 * coalesce(sum(ahorro), 0))::HUGEINT AS savings,
        savings - income AS balance
    FROM placed_activities
    WHERE source = 'minga'
    GROUP BY month, home_region
),
-- `unit` is the number of cents that a figure's last digit stands for.
figures AS (
    SELECT month, region, figure, cents,
        CASE figure WHEN 'income' THEN 10 WHEN 'balance' THEN 1 ELSE 100 END AS unit,
        abs(cents) // unit AS truncated,
        unit * (truncated + (2 * (abs(cents) % unit) + truncated % 2 > unit)::INTEGER) AS shown,
        if(cents < 0, '-', '') || replace(format('{:,}', shown // 100), ',', '.') || CASE unit
            WHEN 100 THEN ''
            WHEN 10 THEN ',' || (shown % 100 // 10)
            ELSE ',' || lpad((shown % 100)::VARCHAR, 2, '0')
        END AS printed
    FROM sums UNPIVOT (cents FOR figure IN (conversations, income, savings, balance))
)
SELECT month, region,
    min(printed) FILTER (figure = 'conversations') AS conversations,
    min(printed) FILTER (figure = 'income') AS income,
    min(printed) FILTER (figure = 'savings') AS savings,
    min(printed) FILTER (figure = 'balance') AS balance
FROM figures
GROUP BY ALL
