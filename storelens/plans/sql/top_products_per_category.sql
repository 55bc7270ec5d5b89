-- top products per category
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT p.category, oi.product_id, SUM(oi.line_total) AS rev, SUM(oi.quantity) AS units
    FROM order_items oi JOIN products p ON oi.product_id = p.product_id
    GROUP BY p.category, oi.product_id
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST, product_id) AS rk FROM j
)
SELECT category, CAST(rk AS INTEGER) AS product_rank, product_id, CAST(rev AS DOUBLE) AS line_revenue,
       CAST(units AS BIGINT) AS units
FROM r WHERE rk <= 5
ORDER BY category NULLS FIRST, product_rank
