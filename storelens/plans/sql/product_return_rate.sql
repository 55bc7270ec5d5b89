-- product return rate
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT oi.product_id, p.category, o.order_id, o.is_returned
    FROM order_items oi
    JOIN store_orders o ON oi.order_id = o.order_id
    JOIN products p ON oi.product_id = p.product_id
), g AS (
    SELECT product_id, category, COUNT(DISTINCT order_id) AS n,
           COUNT(DISTINCT CASE WHEN is_returned = 1 THEN order_id END) AS ret
    FROM j GROUP BY product_id, category
)
SELECT product_id, category, n AS orders, ret AS returned_orders, CAST(sign(10000 * ret) * sign(n) * ((2 * abs(10000 * ret) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_rate_pct
FROM g WHERE n >= 30
ORDER BY return_rate_pct DESC NULLS LAST, product_id
