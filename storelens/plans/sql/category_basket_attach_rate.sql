-- category basket attach rate
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT DISTINCT o.order_id, p.category, strftime(CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(o.order_date) = 10 THEN try_strptime(o.order_date, '%Y-%m-%d') ELSE try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
), k AS (
    SELECT * FROM j WHERE ym IS NOT NULL AND category IS NOT NULL
), s AS (
    SELECT ym, category, COUNT(*) AS nx FROM k GROUP BY ym, category
), b AS (
    SELECT x.ym, x.category, y.category AS attached_category, COUNT(*) AS nb
    FROM k x JOIN k y ON x.ym = y.ym AND x.order_id = y.order_id AND x.category <> y.category
    GROUP BY x.ym, x.category, y.category
)
SELECT b.ym AS year_month, b.category, b.attached_category, CAST(s.nx AS BIGINT) AS orders_with_category,
       CAST(b.nb AS BIGINT) AS orders_with_both,
       CAST(sign(10000 * b.nb) * sign(s.nx) * ((2 * abs(10000 * b.nb) + abs(s.nx)) // (2 * abs(NULLIF(s.nx, 0)))) AS DOUBLE) / 100 AS attach_rate_pct
FROM b JOIN s ON b.ym = s.ym AND b.category = s.category
ORDER BY year_month, b.category, b.attached_category
