SELECT
    order_day,
    CAST(year(order_day) AS INTEGER) AS calendar_year,
    CAST(month(order_day) AS INTEGER) AS calendar_month,
    CAST(weekofyear(order_day) AS INTEGER) AS iso_week,
    date_block_num,
    CAST(floor((order_day - DATE '2018-01-01') / 7) + 1 AS INTEGER) AS continuous_week,
    CAST(date_diff('month', DATE '2018-01-01', order_day) AS INTEGER) AS month_index,
    order_lines
FROM (
    SELECT CAST(ordered_at AS DATE) AS order_day, date_block_num, count(*) AS order_lines
    FROM parsed_orders GROUP BY ALL
)
WHERE order_day IS NOT NULL
