-- category monthly trend
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT p.category, oi.line_total, o.order_id, strftime(CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(o.order_date) = 10 THEN try_strptime(o.order_date, '%Y-%m-%d') ELSE try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
), g AS (
    SELECT category, ym, SUM(line_total) AS rev, COUNT(DISTINCT order_id) AS n
    FROM j WHERE ym IS NOT NULL GROUP BY category, ym
), p AS (
    SELECT category, strftime(strptime(ym || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS next_ym,
           rev AS prev
    FROM g
)
SELECT g.category, g.ym AS year_month, CAST(g.rev AS DOUBLE) AS line_revenue, g.n AS orders,
       CAST(p.prev AS DOUBLE) AS previous_revenue,
       CAST(sign(10000 * (CAST((g.rev) * 100 AS HUGEINT) - CAST((p.prev) * 100 AS HUGEINT))) * sign(CAST((p.prev) * 100 AS HUGEINT)) * ((2 * abs(10000 * (CAST((g.rev) * 100 AS HUGEINT) - CAST((p.prev) * 100 AS HUGEINT))) + abs(CAST((p.prev) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((p.prev) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS change_pct
FROM g LEFT JOIN p ON g.category IS NOT DISTINCT FROM p.category AND g.ym = p.next_ym
ORDER BY g.category NULLS FIRST, year_month
