-- channel value vs roi
-- Rounding half away from zero is written as integer division on cents.
WITH v AS (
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
), m AS (
    SELECT channel, CAST(SUM(budget) AS DOUBLE) AS total_budget,
           CAST(SUM(attributed_reven) AS DOUBLE) AS total_attributed_revenue,
           CAST(sign(100 * CAST((SUM(attributed_reven)) * 100 AS HUGEINT)) * sign(CAST((SUM(budget)) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((SUM(attributed_reven)) * 100 AS HUGEINT)) + abs(CAST((SUM(budget)) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((SUM(budget)) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS marketing_roi
    FROM campaigns GROUP BY channel
)
SELECT COALESCE(v.acquisition_channel, m.channel) AS channel,
       v.total_customers, v.average_customer_spend, v.total_customer_revenue, v.average_orders_per_customer,
       m.total_budget, m.total_attributed_revenue, m.marketing_roi
FROM v FULL OUTER JOIN m ON v.acquisition_channel = m.channel
ORDER BY channel NULLS FIRST
