-- regional category mix
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT c.region, o.order_year, p.category, oi.line_total
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
), g AS (
    SELECT region, order_year, category, CAST(SUM(line_total) * 100 AS HUGEINT) AS r
    FROM j GROUP BY region, order_year, category
), w AS (
    SELECT *, SUM(r) OVER (PARTITION BY region, order_year) AS t FROM g
), s AS (
    SELECT w.*, p.r AS pr, p.t AS pt
    FROM w LEFT JOIN w p
      ON w.region IS NOT DISTINCT FROM p.region AND w.category IS NOT DISTINCT FROM p.category
     AND p.order_year = w.order_year - 1
)
SELECT region, order_year, category, CAST(r AS DOUBLE) / 100 AS line_revenue,
       CAST(sign(10000 * r) * sign(t) * ((2 * abs(10000 * r) + abs(t)) // (2 * abs(NULLIF(t, 0)))) AS DOUBLE) / 100 AS share_pct,
       CAST(sign(10000 * pr) * sign(pt) * ((2 * abs(10000 * pr) + abs(pt)) // (2 * abs(NULLIF(pt, 0)))) AS DOUBLE) / 100 AS previous_share_pct,
       CAST(sign(10000 * (r * pt - pr * t)) * sign(t * pt) * ((2 * abs(10000 * (r * pt - pr * t)) + abs(t * pt)) // (2 * abs(NULLIF(t * pt, 0)))) AS DOUBLE) / 100 AS share_change_pts
FROM s
ORDER BY region NULLS FIRST, order_year NULLS FIRST, category NULLS FIRST
