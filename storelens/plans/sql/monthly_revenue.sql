-- monthly revenue
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym, SUM(net_amount) AS rev, COUNT(DISTINCT order_id) AS n
    FROM store_orders
    GROUP BY ym
)
SELECT ym AS year_month, CAST(rev AS DOUBLE) AS total_net_revenue, n AS total_orders,
       CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS average_order_value
FROM g
ORDER BY year_month NULLS FIRST
