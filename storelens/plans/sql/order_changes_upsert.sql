-- order changes upsert
-- Rounding half away from zero is written as integer division on cents.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    mx AS (SELECT order_id, MAX(ingested_at) AS m FROM d GROUP BY order_id),
    lt AS (SELECT d.* FROM d JOIN mx ON d.order_id = mx.order_id AND d.ingested_at = mx.m),
    ok AS (SELECT order_id FROM lt GROUP BY order_id HAVING COUNT(*) = 1),
    snap AS (SELECT lt.* FROM lt JOIN ok ON lt.order_id = ok.order_id),
    ch AS (SELECT DISTINCT * FROM order_changes),
    ret AS (
        SELECT order_id, is_returned FROM (
            SELECT order_id, is_returned,
                   ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
            FROM ch WHERE is_returned IS NOT NULL) WHERE rn = 1),
    amt AS (
        SELECT order_id, net_amount FROM (
            SELECT order_id, net_amount,
                   ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
            FROM ch WHERE net_amount IS NOT NULL) WHERE rn = 1),
    lc AS (SELECT order_id, MAX(changed_at) AS last_changed_at FROM ch GROUP BY order_id)
SELECT s.order_id, s.customer_id, s.order_date, s.order_year, s.order_month,
       COALESCE(amt.net_amount, s.net_amount) AS net_amount, s.discount_pct,
       COALESCE(ret.is_returned, s.is_returned) AS is_returned,
       s.ab_variant, s.device, s.channel, s.ingested_at, lc.last_changed_at
FROM snap s
LEFT JOIN ret ON s.order_id = ret.order_id
LEFT JOIN amt ON s.order_id = amt.order_id
LEFT JOIN lc ON s.order_id = lc.order_id
ORDER BY s.order_id
