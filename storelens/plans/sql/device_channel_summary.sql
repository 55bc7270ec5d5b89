-- device channel summary
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT device, channel AS sales_channel, SUM(net_amount) AS rev, COUNT(DISTINCT order_id) AS n,
           COUNT(DISTINCT CASE WHEN is_returned = 1 THEN order_id END) AS ret
    FROM store_orders GROUP BY device, channel
)
SELECT device, sales_channel, CAST(rev AS DOUBLE) AS total_net_revenue, n AS total_orders,
       CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS average_order_value, CAST(sign(10000 * ret) * sign(n) * ((2 * abs(10000 * ret) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_rate_pct
FROM g
ORDER BY device NULLS FIRST, sales_channel NULLS FIRST
