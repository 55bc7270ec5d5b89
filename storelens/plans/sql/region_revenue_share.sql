-- region revenue share
-- Rounding half away from zero is written as integer division on cents.
WITH ry AS (
    SELECT c.region, o.order_year, SUM(o.net_amount) AS rev
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
    GROUP BY c.region, o.order_year
), w AS (
    SELECT region, order_year, rev, SUM(rev) OVER (PARTITION BY order_year) AS yr FROM ry
)
SELECT region, order_year, CAST(rev AS DOUBLE) AS total_net_revenue,
       CAST(sign(10000 * CAST((rev) * 100 AS HUGEINT)) * sign(CAST((yr) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((rev) * 100 AS HUGEINT)) + abs(CAST((yr) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((yr) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS share_pct
FROM w
ORDER BY region NULLS FIRST, order_year NULLS FIRST
