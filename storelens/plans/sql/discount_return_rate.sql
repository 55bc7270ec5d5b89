-- discount return rate
-- Rounding half away from zero is written as integer division on cents.
WITH b AS (
    SELECT order_id, net_amount, is_returned,
           CASE WHEN discount_pct IS NULL THEN 'unknown'
                WHEN discount_pct <= 0 THEN '0'
                WHEN discount_pct <= 10 THEN '(0,10]'
                WHEN discount_pct <= 20 THEN '(10,20]'
                WHEN discount_pct <= 30 THEN '(20,30]'
                ELSE '(30,100]' END AS discount_band
    FROM store_orders
), g AS (
    SELECT discount_band, COUNT(DISTINCT order_id) AS n,
           COUNT(DISTINCT CASE WHEN is_returned = 1 THEN order_id END) AS ret, SUM(net_amount) AS rev
    FROM b GROUP BY discount_band
)
SELECT discount_band, n AS total_orders, ret AS returned_orders, CAST(sign(10000 * ret) * sign(n) * ((2 * abs(10000 * ret) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_rate_pct,
       CAST(rev AS DOUBLE) AS total_net_revenue, CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS average_order_value
FROM g
ORDER BY discount_band
