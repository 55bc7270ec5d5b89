-- monthly revenue check
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym, SUM(net_amount) AS rev, COUNT(DISTINCT order_id) AS n
    FROM store_orders
    GROUP BY ym
)
SELECT COUNT(*) AS total_months, CAST(SUM(rev) AS DOUBLE) AS total_net_revenue,
       CAST(SUM(n) AS BIGINT) AS total_orders, MIN(ym) AS first_month, MAX(ym) AS last_month
FROM g
