-- ab comparison
-- Rounding half away from zero is written as integer division on cents.
WITH r AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders)
    WHERE ot >= TIMESTAMP '2024-06-01' AND ab_variant IN ('A', 'B')
), j AS (
    SELECT r.order_id, r.customer_id, r.net_amount, r.ab_variant,
           CASE WHEN date_diff('microsecond', CAST(c.signup_date AS TIMESTAMP), r.ot)
                     BETWEEN 0 AND 60 * 86400000000 THEN 'New' ELSE 'Repeat' END AS customer_type
    FROM r JOIN customers c ON r.customer_id = c.customer_id
), u AS (
    SELECT 'All' AS segment, ab_variant, COUNT(DISTINCT order_id) AS n,
           CAST((SUM(net_amount)) * 100 AS HUGEINT) AS s, COUNT(net_amount) AS k
    FROM r GROUP BY ab_variant
    UNION ALL
    SELECT customer_type AS segment, ab_variant, COUNT(DISTINCT order_id) AS n,
           CAST((SUM(net_amount)) * 100 AS HUGEINT) AS s, COUNT(net_amount) AS k
    FROM j GROUP BY customer_type, ab_variant
), p AS (
    SELECT segment,
           MAX(CASE WHEN ab_variant = 'A' THEN n END) AS cn, MAX(CASE WHEN ab_variant = 'A' THEN s END) AS cs,
           MAX(CASE WHEN ab_variant = 'A' THEN k END) AS ck,
           MAX(CASE WHEN ab_variant = 'B' THEN n END) AS tn, MAX(CASE WHEN ab_variant = 'B' THEN s END) AS ts,
           MAX(CASE WHEN ab_variant = 'B' THEN k END) AS tk
    FROM u GROUP BY segment
)
SELECT segment, cn AS control_orders, CAST(sign(cs) * sign(ck) * ((2 * abs(cs) + abs(ck)) // (2 * abs(NULLIF(ck, 0)))) AS DOUBLE) / 100 AS control_aov,
       tn AS treatment_orders, CAST(sign(ts) * sign(tk) * ((2 * abs(ts) + abs(tk)) // (2 * abs(NULLIF(tk, 0)))) AS DOUBLE) / 100 AS treatment_aov,
       CAST(sign(ts * ck - cs * tk) * sign(tk * ck) * ((2 * abs(ts * ck - cs * tk) + abs(tk * ck)) // (2 * abs(NULLIF(tk * ck, 0)))) AS DOUBLE) / 100 AS aov_difference,
       CAST(sign(10000 * (ts * ck - cs * tk)) * sign(tk * cs) * ((2 * abs(10000 * (ts * ck - cs * tk)) + abs(tk * cs)) // (2 * abs(NULLIF(tk * cs, 0)))) AS DOUBLE) / 100 AS aov_lift_pct
FROM p
ORDER BY CASE segment WHEN 'All' THEN 0 WHEN 'New' THEN 1 ELSE 2 END
