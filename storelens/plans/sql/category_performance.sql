-- category performance
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT p.category, oi.line_total, p.margin_pct, o.order_id, o.is_returned
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
), g AS (
    SELECT category, SUM(line_total) AS rev,
           CAST(SUM(margin_pct) * 10000 AS HUGEINT) AS msum, COUNT(margin_pct) AS mcnt,
           COUNT(DISTINCT CASE WHEN is_returned = 1 THEN order_id END) AS ret,
           COUNT(DISTINCT order_id) AS n
    FROM j GROUP BY category
)
SELECT category,
       CAST(rev AS DOUBLE) AS total_revenue,
       CAST(sign(msum) * sign(100 * mcnt) * ((2 * abs(msum) + abs(100 * mcnt)) // (2 * abs(NULLIF(100 * mcnt, 0)))) AS DOUBLE) / 100 AS average_margin_pct,
       CAST(sign(10000 * ret) * sign(n) * ((2 * abs(10000 * ret) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_rate_pct
FROM g
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
