-- customer value by channel
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT ch AS acquisition_channel, COUNT(*) AS total_customers,
           CAST(sign(CAST((SUM(s)) * 100 AS HUGEINT)) * sign(COUNT(s)) * ((2 * abs(CAST((SUM(s)) * 100 AS HUGEINT)) + abs(COUNT(s))) // (2 * abs(NULLIF(COUNT(s), 0)))) AS DOUBLE) / 100 AS average_customer_spend,
           CAST(SUM(s) AS DOUBLE) AS total_customer_revenue,
           CAST(sign(100 * SUM(n)) * sign(COUNT(*)) * ((2 * abs(100 * SUM(n)) + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS average_orders_per_customer
    FROM (
        SELECT c.customer_id, c.acquisition_chan AS ch, SUM(o.net_amount) AS s, COUNT(DISTINCT o.order_id) AS n
        FROM customers c JOIN store_orders o ON c.customer_id = o.customer_id
        GROUP BY c.customer_id, c.acquisition_chan
    ) pc
    GROUP BY ch
)
SELECT * FROM g
ORDER BY average_customer_spend DESC NULLS LAST, acquisition_channel NULLS FIRST
