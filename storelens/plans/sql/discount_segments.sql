-- discount segments
-- Rounding half away from zero is written as integer division on cents.
WITH pc AS (
    SELECT customer_id, SUM(discount_pct) AS dsum, COUNT(discount_pct) AS dn,
           COUNT(DISTINCT order_id) AS o, SUM(net_amount) AS s
    FROM store_orders GROUP BY customer_id
), seg AS (
    SELECT CASE WHEN dsum > 20 * dn THEN 'High Discount (>20%)' ELSE 'Standard Discount (<=20%)' END
               AS discount_segment,
           CASE WHEN dn > 0 THEN CAST(dsum AS DOUBLE) / dn END AS mean_d, o, s
    FROM pc
), g AS (
    SELECT discount_segment, COUNT(*) AS k, AVG(mean_d) AS md, SUM(o) AS so, SUM(s) AS ss, COUNT(s) AS ks
    FROM seg GROUP BY discount_segment
)
SELECT discount_segment, k AS total_customers,
       round(md, 2) AS average_discount_pct,
       CAST(sign(100 * so) * sign(k) * ((2 * abs(100 * so) + abs(k)) // (2 * abs(NULLIF(k, 0)))) AS DOUBLE) / 100 AS average_orders_per_customer,
       CAST(sign(CAST((ss) * 100 AS HUGEINT)) * sign(ks) * ((2 * abs(CAST((ss) * 100 AS HUGEINT)) + abs(ks)) // (2 * abs(NULLIF(ks, 0)))) AS DOUBLE) / 100 AS average_customer_spend,
       CAST(ss AS DOUBLE) AS total_revenue,
       CAST(sign(CAST((ss) * 100 AS HUGEINT)) * sign(so) * ((2 * abs(CAST((ss) * 100 AS HUGEINT)) + abs(so)) // (2 * abs(NULLIF(so, 0)))) AS DOUBLE) / 100 AS average_order_value
FROM g
ORDER BY average_discount_pct NULLS FIRST, discount_segment
