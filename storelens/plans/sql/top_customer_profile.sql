-- top customer profile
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
    SELECT *, COUNT(*) OVER () AS nn FROM r
), tot AS (
    SELECT SUM(s) AS t FROM g
), p AS (
    SELECT region, acquisition_channel, COUNT(*) AS k, SUM(s) AS ss, COUNT(s) AS ks, SUM(n) AS sn
    FROM w WHERE rk <= ceil(nn * 5 / 100.0)
    GROUP BY region, acquisition_channel
)
SELECT region, acquisition_channel, k AS top_customers, CAST(ss AS DOUBLE) AS total_spend,
       CAST(sign(CAST((ss) * 100 AS HUGEINT)) * sign(ks) * ((2 * abs(CAST((ss) * 100 AS HUGEINT)) + abs(ks)) // (2 * abs(NULLIF(ks, 0)))) AS DOUBLE) / 100 AS average_spend,
       CAST(sign(100 * sn) * sign(k) * ((2 * abs(100 * sn) + abs(k)) // (2 * abs(NULLIF(k, 0)))) AS DOUBLE) / 100 AS average_orders,
       CAST(sign(10000 * CAST((ss) * 100 AS HUGEINT)) * sign(CAST((tot.t) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((ss) * 100 AS HUGEINT)) + abs(CAST((tot.t) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((tot.t) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS spend_share_pct
FROM p CROSS JOIN tot
ORDER BY total_spend DESC NULLS LAST, region NULLS FIRST, acquisition_channel NULLS FIRST
