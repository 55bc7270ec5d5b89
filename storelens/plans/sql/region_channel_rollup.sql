-- region channel rollup
-- Rounding half away from zero is written as integer division on cents.
WITH j AS (
    SELECT c.region, c.acquisition_chan AS acquisition_channel, o.order_year, o.order_id, o.net_amount
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
)
SELECT CAST(3 - GROUPING(region) - GROUPING(acquisition_channel) - GROUPING(order_year) AS INTEGER) AS level,
       region, acquisition_channel, order_year,
       CAST(SUM(net_amount) AS DOUBLE) AS total_net_revenue, COUNT(DISTINCT order_id) AS total_orders
FROM j
GROUP BY ROLLUP (region, acquisition_channel, order_year)
