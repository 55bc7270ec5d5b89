-- ab by customer type
-- Rounding half away from zero is written as integer division on cents.
WITH r AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders)
    WHERE ot >= TIMESTAMP '2024-06-01' AND ab_variant IN ('A', 'B')
), j AS (
    SELECT r.order_id, r.customer_id, r.net_amount, r.ab_variant,
           CASE WHEN date_diff('microsecond', CAST(c.signup_date AS TIMESTAMP), r.ot)
                     BETWEEN 0 AND 60 * 86400000000 THEN 'New' ELSE 'Repeat' END AS customer_type
    FROM r JOIN customers c ON r.customer_id = c.customer_id
), g AS (
    SELECT ab_variant, customer_type, COUNT(DISTINCT order_id) AS n, COUNT(DISTINCT customer_id) AS nc,
           SUM(net_amount) AS s, COUNT(net_amount) AS k
    FROM j GROUP BY ab_variant, customer_type
)
SELECT ab_variant, customer_type, n AS total_orders, nc AS total_customers,
       CAST(s AS DOUBLE) AS total_net_revenue, CAST(sign(CAST((s) * 100 AS HUGEINT)) * sign(k) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(k)) // (2 * abs(NULLIF(k, 0)))) AS DOUBLE) / 100 AS average_order_value
FROM g
ORDER BY customer_type, ab_variant
