-- revenue by region year
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT c.region, o.order_year, SUM(o.net_amount) AS rev, COUNT(DISTINCT o.order_id) AS n
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
    GROUP BY c.region, o.order_year
)
SELECT region, order_year,
       CAST(rev AS DOUBLE) AS total_net_revenue,
       n AS total_orders,
       CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS average_order_value
FROM g
ORDER BY region NULLS FIRST, order_year NULLS FIRST
