-- Orders credited to the campaign of the customer's last visit up to 30 days before the order day.
-- Rounding half away from zero is written as integer division on cents.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    mx AS (SELECT order_id, MAX(ingested_at) AS m FROM d GROUP BY order_id),
    lt AS (SELECT d.* FROM d JOIN mx ON d.order_id = mx.order_id AND d.ingested_at = mx.m),
    ok AS (SELECT order_id FROM lt GROUP BY order_id HAVING COUNT(*) = 1),
    snap AS (SELECT lt.* FROM lt JOIN ok ON lt.order_id = ok.order_id),
    o AS (SELECT order_id, customer_id, net_amount,
                 CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS day FROM snap),
    pairs AS (
        SELECT o.order_id, o.net_amount, t.campaign_id,
               ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY t.touched_at DESC, t.touch_id DESC) AS rn
        FROM o JOIN campaign_touches t ON o.customer_id = t.customer_id
             AND date_diff('day', CAST(t.touched_at AS DATE), o.day) BETWEEN 0 AND 30
        WHERE t.campaign_id IN (SELECT campaign_id FROM campaigns)),
    g AS (SELECT campaign_id, COUNT(*) AS n, SUM(net_amount) AS revenue FROM pairs WHERE rn = 1 GROUP BY campaign_id),
    c AS (SELECT DISTINCT campaign_id, budget, attributed_reven FROM campaigns),
    v AS (
        SELECT c.*, COALESCE(n, 0) AS n, COALESCE(revenue, 0) AS revenue,
               CAST(COALESCE(revenue, 0) * 100 AS HUGEINT) AS r, CAST(budget * 100 AS HUGEINT) AS b
        FROM c LEFT JOIN g USING (campaign_id))
SELECT campaign_id, budget, attributed_reven AS reported_revenue, n AS credited_orders, revenue AS credited_revenue,
       CAST(sign((r)) * ((200 * abs(r) + (b)) // (2 * NULLIF(b, 0))) AS DOUBLE) / 100 AS credited_return
FROM v
ORDER BY campaign_id
