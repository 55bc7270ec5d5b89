-- ab guardrail metrics
-- Rounding half away from zero is written as integer division on cents.
WITH r AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders)
    WHERE ot >= TIMESTAMP '2024-06-01' AND ab_variant IN ('A', 'B')
), f AS (
    SELECT order_id,
           bool_or(reason = 'return_received') AS rr,
           bool_or(reason = 'price_adjustment') AS pa,
           bool_or(reason = 'return_cancelled') AS rc
    FROM order_changes GROUP BY order_id
), g AS (
    SELECT r.ab_variant, COUNT(DISTINCT r.order_id) AS n,
           SUM(r.net_amount) AS s, COUNT(r.net_amount) AS k,
           COUNT(DISTINCT CASE WHEN r.is_returned = 1 THEN r.order_id END) AS ret,
           CAST(SUM(r.discount_pct) * 10000 AS HUGEINT) AS ds, COUNT(r.discount_pct) AS dk,
           COUNT(DISTINCT CASE WHEN f.rr THEN r.order_id END) AS nrr,
           COUNT(DISTINCT CASE WHEN f.pa THEN r.order_id END) AS npa,
           COUNT(DISTINCT CASE WHEN f.rc THEN r.order_id END) AS nrc
    FROM r LEFT JOIN f ON r.order_id = f.order_id
    GROUP BY r.ab_variant
)
SELECT ab_variant, n AS total_orders,
       CAST(sign(CAST((s) * 100 AS HUGEINT)) * sign(k) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(k)) // (2 * abs(NULLIF(k, 0)))) AS DOUBLE) / 100 AS average_order_value,
       CAST(sign(10000 * ret) * sign(n) * ((2 * abs(10000 * ret) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_rate_pct,
       CAST(sign(ds) * sign(dk) * ((2 * abs(ds) + abs(100 * dk)) // (2 * abs(NULLIF(100 * dk, 0)))) AS DOUBLE) / 100 AS average_discount_pct,
       CAST(sign(10000 * nrr) * sign(n) * ((2 * abs(10000 * nrr) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS later_return_orders_pct,
       CAST(sign(10000 * npa) * sign(n) * ((2 * abs(10000 * npa) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS price_adjusted_orders_pct,
       CAST(sign(10000 * nrc) * sign(n) * ((2 * abs(10000 * nrc) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS return_cancelled_orders_pct
FROM g
ORDER BY ab_variant
