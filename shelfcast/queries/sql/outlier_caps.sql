WITH around_quantity AS (
    SELECT sorted[CAST(floor(place) AS BIGINT)] AS low, sorted[CAST(ceil(place) AS BIGINT)] AS high, place
    FROM (SELECT list_sort(list(item_cnt_day)) AS sorted, 1 + (count(*) - 1) * 0.99 AS place FROM history_lines)
), first_cap AS (
    SELECT 3 * (low + (high - low) * (place - floor(place))) AS cap FROM around_quantity
), survivors AS (
    SELECT * FROM history_lines WHERE item_cnt_day >= 0 AND item_cnt_day < (SELECT cap FROM first_cap)
), around_price AS (
    SELECT sorted[CAST(floor(place) AS BIGINT)] AS low, sorted[CAST(ceil(place) AS BIGINT)] AS high, place
    FROM (SELECT list_sort(list(item_price)) AS sorted, 1 + (count(*) - 1) * 0.95 AS place FROM survivors)
), second_cap AS (
    SELECT low + (high - low) * (place - floor(place)) AS cap FROM around_price
)
SELECT
    (SELECT count(*) FROM history_lines) AS order_lines,
    (SELECT cap FROM first_cap) AS quantity_cap,
    (SELECT count(*) FROM survivors) AS after_quantity,
    (SELECT cap FROM second_cap) AS price_cap,
    (SELECT count(*) FROM survivors WHERE item_price >= 0 AND item_price < (SELECT cap FROM second_cap)) AS after_price
