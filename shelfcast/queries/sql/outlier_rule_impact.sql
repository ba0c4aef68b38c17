WITH marked AS (
    SELECT item_category_id, (item_id, item_charac_id) AS sku,
        item_cnt_day >= 0 AND item_cnt_day < 30 AND item_price >= 0 AND item_price < 10000 AS by_fixed,
        item_cnt_day >= 0 AND item_cnt_day < (SELECT quantity_cap FROM outlier_caps)
            AND item_price >= 0 AND item_price < (SELECT price_cap FROM outlier_caps) AS by_quantile
    FROM history_lines
)
SELECT
    item_category_id,
    count(*) AS order_lines,
    count(*) FILTER (by_fixed) AS kept_fixed,
    count(*) FILTER (by_quantile) AS kept_quantile,
    count(*) FILTER (by_fixed AND by_quantile) AS kept_both,
    count(DISTINCT sku) AS skus,
    skus - count(DISTINCT sku) FILTER (by_fixed) AS skus_lost_fixed,
    skus - count(DISTINCT sku) FILTER (by_quantile) AS skus_lost_quantile
FROM marked
GROUP BY item_category_id
