-- customer spend deciles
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
    SELECT *, COUNT(*) OVER () AS nn, SUM(s0) OVER () AS tot FROM r
), d AS (
    SELECT CAST(1 + floor((rk - 1) * 10 / nn) AS INTEGER) AS decile, s0, tot FROM w
)
SELECT decile, COUNT(*) AS customers, CAST(MIN(s0) AS DOUBLE) AS min_spend, CAST(MAX(s0) AS DOUBLE) AS max_spend,
       CAST(SUM(s0) AS DOUBLE) AS total_spend,
       CAST(sign(10000 * CAST((SUM(s0)) * 100 AS HUGEINT)) * sign(CAST((MAX(tot)) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((SUM(s0)) * 100 AS HUGEINT)) + abs(CAST((MAX(tot)) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((MAX(tot)) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS spend_share_pct
FROM d GROUP BY decile
ORDER BY decile
