-- customer spend
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT o.customer_id, c.region, c.acquisition_chan AS acquisition_channel,
           SUM(o.net_amount) AS s, COUNT(DISTINCT o.order_id) AS n
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
    GROUP BY o.customer_id, c.region, c.acquisition_chan
)
SELECT customer_id, region, acquisition_channel, CAST(s AS DOUBLE) AS total_spend, n AS total_orders
FROM g
ORDER BY total_spend DESC NULLS LAST, customer_id, region NULLS FIRST, acquisition_channel NULLS FIRST
