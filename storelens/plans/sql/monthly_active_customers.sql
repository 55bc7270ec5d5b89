-- monthly active customers
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT customer_id, order_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders WHERE customer_id IS NOT NULL
), v AS (
    SELECT customer_id, order_id, ot, strftime(ot, '%Y-%m') AS ym FROM t WHERE ot IS NOT NULL
), g AS (
    SELECT ym, COUNT(DISTINCT customer_id) AS act, COUNT(DISTINCT order_id) AS n FROM v GROUP BY ym
), f AS (
    SELECT strftime(MIN(ot), '%Y-%m') AS ym FROM v GROUP BY customer_id
), fc AS (
    SELECT ym, COUNT(*) AS firsts FROM f GROUP BY ym
)
SELECT g.ym AS year_month, g.act AS active_customers, COALESCE(fc.firsts, 0) AS first_time_customers,
       CAST(sign(100 * g.n) * sign(g.act) * ((2 * abs(100 * g.n) + abs(g.act)) // (2 * abs(NULLIF(g.act, 0)))) AS DOUBLE) / 100 AS orders_per_customer
FROM g LEFT JOIN fc ON g.ym = fc.ym
ORDER BY year_month
