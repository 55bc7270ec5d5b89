-- customer pareto
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT o.customer_id, c.region, c.acquisition_chan AS acquisition_channel,
           SUM(o.net_amount) AS s, COUNT(DISTINCT o.order_id) AS n
    FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
    GROUP BY o.customer_id, c.region, c.acquisition_chan
), r AS (
    SELECT *, COALESCE(s, 0) AS s0,
           ROW_NUMBER() OVER (ORDER BY COALESCE(s, 0) DESC, customer_id, region NULLS FIRST,
                              acquisition_channel NULLS FIRST) AS rk
    FROM g
), w AS (
    SELECT *, SUM(s0) OVER (ORDER BY rk ROWS UNBOUNDED PRECEDING) AS run,
           SUM(s0) OVER () AS tot, COUNT(*) OVER () AS nn
    FROM r
)
SELECT customer_id, region, acquisition_channel, CAST(s AS DOUBLE) AS total_spend, n AS total_orders,
       rk AS spend_rank, CAST(run AS DOUBLE) AS running_spend,
       CAST(sign(10000 * CAST((run) * 100 AS HUGEINT)) * sign(CAST((tot) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((run) * 100 AS HUGEINT)) + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((tot) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS cumulative_revenue_pct,
       CAST(sign(10000 * rk) * sign(nn) * ((2 * abs(10000 * rk) + abs(nn)) // (2 * abs(NULLIF(nn, 0)))) AS DOUBLE) / 100 AS cumulative_customer_pct
FROM w
ORDER BY spend_rank
