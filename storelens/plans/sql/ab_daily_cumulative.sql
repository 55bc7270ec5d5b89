-- ab daily cumulative
-- Rounding half away from zero is written as integer division on cents.
WITH r AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders)
    WHERE ot >= TIMESTAMP '2024-06-01' AND ab_variant IN ('A', 'B')
), rd AS (
    SELECT ab_variant, order_id, net_amount, CAST(ot AS DATE) AS day FROM r
), daily AS (
    SELECT ab_variant, day, SUM(net_amount) AS s, COUNT(net_amount) AS k FROM rd GROUP BY ab_variant, day
), fd AS (
    SELECT ab_variant, day, COUNT(*) AS nn
    FROM (SELECT ab_variant, order_id, MIN(day) AS day FROM rd GROUP BY ab_variant, order_id)
    GROUP BY ab_variant, day
), j AS (
    SELECT d.ab_variant, d.day, d.s, d.k, COALESCE(fd.nn, 0) AS nn
    FROM daily d LEFT JOIN fd ON d.ab_variant = fd.ab_variant AND d.day = fd.day
), c AS (
    SELECT ab_variant, day, SUM(nn) OVER w AS co, SUM(s) OVER w AS cs, SUM(k) OVER w AS ck
    FROM j WINDOW w AS (PARTITION BY ab_variant ORDER BY day ROWS UNBOUNDED PRECEDING)
)
SELECT ab_variant, day, CAST(co AS BIGINT) AS cumulative_orders, CAST(cs AS DOUBLE) AS cumulative_revenue,
       CAST(sign(CAST((cs) * 100 AS HUGEINT)) * sign(ck) * ((2 * abs(CAST((cs) * 100 AS HUGEINT)) + abs(ck)) // (2 * abs(NULLIF(ck, 0)))) AS DOUBLE) / 100 AS cumulative_aov
FROM c
ORDER BY ab_variant, day
