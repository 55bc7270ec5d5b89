-- product margin contribution
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT p.category, oi.line_total, p.margin_pct, strftime(CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(o.order_date) = 10 THEN try_strptime(o.order_date, '%Y-%m-%d') ELSE try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
), g AS (
    SELECT category, ym, CAST(SUM(line_total) * 100 AS HUGEINT) AS r,
           CAST(SUM(line_total * margin_pct) * 1000000 AS HUGEINT) AS m8,
           CAST(SUM(CASE WHEN margin_pct IS NOT NULL THEN line_total END) * 100 AS HUGEINT) AS rk
    FROM j WHERE ym IS NOT NULL GROUP BY category, ym
), w AS (
    SELECT *, SUM(m8) OVER (PARTITION BY ym) AS t8 FROM g
)
SELECT category, ym AS year_month, CAST(r AS DOUBLE) / 100 AS line_revenue,
       CAST(sign(m8) * ((2 * abs(m8) + 1000000) // 2000000) AS DOUBLE) / 100 AS margin_amount,
       CAST(sign(m8) * sign(rk) * ((2 * abs(m8) + abs(100 * rk)) // (2 * abs(NULLIF(100 * rk, 0)))) AS DOUBLE) / 100 AS weighted_margin_pct,
       CAST(sign(10000 * m8) * sign(t8) * ((2 * abs(10000 * m8) + abs(t8)) // (2 * abs(NULLIF(t8, 0)))) AS DOUBLE) / 100 AS month_margin_share_pct
FROM w
ORDER BY year_month, category NULLS FIRST
