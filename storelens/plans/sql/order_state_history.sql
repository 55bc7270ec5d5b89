-- Every state of each order's return flag and amount, each looked up anew among all its changes.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    mx AS (SELECT order_id, MAX(ingested_at) AS m FROM d GROUP BY order_id),
    lt AS (SELECT d.* FROM d JOIN mx ON d.order_id = mx.order_id AND d.ingested_at = mx.m),
    ok AS (SELECT order_id FROM lt GROUP BY order_id HAVING COUNT(*) = 1),
    snap AS (SELECT lt.* FROM lt JOIN ok ON lt.order_id = ok.order_id),
    ch AS (SELECT DISTINCT order_id, change_id, changed_at, is_returned, net_amount FROM order_changes),
    starts AS (
        SELECT order_id, NULL AS valid_from FROM snap
        UNION ALL SELECT DISTINCT order_id, changed_at FROM ch WHERE order_id IN (SELECT order_id FROM snap)),
    st AS (
        SELECT s.order_id, s.valid_from,
               arg_max(ch.is_returned, (ch.changed_at, ch.change_id)) FILTER (ch.is_returned IS NOT NULL) AS ret,
               arg_max(ch.net_amount, (ch.changed_at, ch.change_id)) FILTER (ch.net_amount IS NOT NULL) AS amt
        FROM starts s LEFT JOIN ch ON s.order_id = ch.order_id AND ch.changed_at <= s.valid_from
        GROUP BY s.order_id, s.valid_from)
SELECT order_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, valid_from, LEAD(valid_from) OVER w AS valid_to,
       LEAD(valid_from) OVER w IS NULL AS is_current, COALESCE(ret, snap.is_returned) AS is_returned,
       COALESCE(amt, snap.net_amount) AS net_amount
FROM st JOIN snap USING (order_id)
WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
ORDER BY order_id, version
