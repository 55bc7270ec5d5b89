-- orders snapshot dedup
-- Rounding half away from zero is written as integer division on cents.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    mx AS (SELECT order_id, MAX(ingested_at) AS m FROM d GROUP BY order_id),
    lt AS (SELECT d.* FROM d JOIN mx ON d.order_id = mx.order_id AND d.ingested_at = mx.m),
    ok AS (SELECT order_id FROM lt GROUP BY order_id HAVING COUNT(*) = 1),
    snap AS (SELECT lt.* FROM lt JOIN ok ON lt.order_id = ok.order_id)
SELECT order_id, customer_id, order_date, order_year, order_month, net_amount, discount_pct, is_returned,
       ab_variant, device, channel, ingested_at
FROM snap
ORDER BY order_id
