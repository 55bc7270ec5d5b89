-- Budget of each campaign beside the number and spend of the customers registered through it.
-- Rounding half away from zero is written as integer division on cents.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    mx AS (SELECT order_id, MAX(ingested_at) AS m FROM d GROUP BY order_id),
    lt AS (SELECT d.* FROM d JOIN mx ON d.order_id = mx.order_id AND d.ingested_at = mx.m),
    ok AS (SELECT order_id FROM lt GROUP BY order_id HAVING COUNT(*) = 1),
    snap AS (SELECT lt.* FROM lt JOIN ok ON lt.order_id = ok.order_id),
    acq AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_touches
            WHERE signed_up = 1 AND customer_id IS NOT NULL),
    per AS (
        SELECT acq.campaign_id, acq.customer_id, COUNT(snap.order_id) AS n, SUM(snap.net_amount) AS s
        FROM acq LEFT JOIN snap USING (customer_id) GROUP BY ALL),
    g AS (
        SELECT campaign_id, COUNT(*) AS acquired, COUNT(*) FILTER (n > 0) AS buying, SUM(s) AS revenue
        FROM per GROUP BY campaign_id),
    c AS (SELECT DISTINCT campaign_id, channel, budget FROM campaigns),
    v AS (
        SELECT c.*, COALESCE(acquired, 0) AS n, COALESCE(buying, 0) AS buying, COALESCE(revenue, 0) AS revenue,
               CAST(COALESCE(revenue, 0) * 100 AS HUGEINT) AS r, CAST(budget * 100 AS HUGEINT) AS b
        FROM c LEFT JOIN g USING (campaign_id))
SELECT campaign_id, channel, budget, n AS acquired_customers, buying AS buying_customers, revenue AS customer_revenue,
       CAST(sign((b)) * ((200 * abs(b) + (100 * n)) // (2 * NULLIF(100 * n, 0))) AS DOUBLE) / 100 AS cost_per_customer,
       CAST(sign((r)) * ((200 * abs(r) + (b)) // (2 * NULLIF(b, 0))) AS DOUBLE) / 100 AS value_return
FROM v
ORDER BY campaign_id
