-- customer yearly retention
-- Rounding half away from zero is written as integer division on cents.
WITH a AS (
    SELECT DISTINCT customer_id, order_year FROM store_orders
    WHERE customer_id IS NOT NULL AND order_year IS NOT NULL
), f AS (
    SELECT a.customer_id, a.order_year, b.customer_id IS NOT NULL AS retained
    FROM a LEFT JOIN a b ON b.customer_id = a.customer_id AND b.order_year = a.order_year + 1
), r AS (
    SELECT DISTINCT customer_id, region FROM customers
), g AS (
    SELECT r.region, f.order_year, COUNT(DISTINCT f.customer_id) AS act,
           COUNT(DISTINCT CASE WHEN f.retained THEN f.customer_id END) AS ret
    FROM f JOIN r ON f.customer_id = r.customer_id
    GROUP BY r.region, f.order_year
)
SELECT region, order_year, act AS active_customers, ret AS retained_customers,
       CAST(sign(10000 * ret) * sign(act) * ((2 * abs(10000 * ret) + abs(act)) // (2 * abs(NULLIF(act, 0)))) AS DOUBLE) / 100 AS retention_pct
FROM g
ORDER BY region NULLS FIRST, order_year NULLS FIRST
