-- Each line's share of its order's current net amount, in whole cents.
WITH latest AS (
    SELECT *, RANK() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS place FROM (SELECT DISTINCT * FROM store_orders)
), snapshot AS (
    SELECT order_id, net_amount FROM latest WHERE place = 1 QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
), changed AS (
    SELECT order_id, LAST(net_amount ORDER BY changed_at, change_id) AS net_amount
    FROM order_changes WHERE net_amount IS NOT NULL GROUP BY order_id
), current_orders AS (
    SELECT s.order_id, COALESCE(c.net_amount, s.net_amount) AS net_amount FROM snapshot s LEFT JOIN changed c USING (order_id)
), lines AS (
    SELECT DISTINCT ON (item_id) item_id, order_id, product_id, line_total FROM order_items
), owned AS (
    SELECT o.order_id, net_amount, item_id, product_id, line_total, CAST(abs(net_amount) * 100 AS HUGEINT) AS cents,
           CAST(greatest(COALESCE(line_total, 0), 0) * 100 AS HUGEINT) AS own
    FROM current_orders o LEFT JOIN lines l ON o.order_id = l.order_id
), weighed AS (
    SELECT *, CASE WHEN MAX(own) OVER (PARTITION BY order_id) > 0 THEN own ELSE 1 END AS weight FROM owned
), totals AS (
    SELECT *, CAST(SUM(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM weighed
), cut AS (
    SELECT *, cents * weight // total AS share, cents * weight % total AS lost FROM totals
), ranked AS (
    SELECT *, cents - SUM(share) OVER (PARTITION BY order_id) AS rest,
           ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY lost DESC, item_id) AS turn
    FROM cut
)
SELECT order_id, item_id, product_id, line_total,
       CAST(sign(net_amount) * (share + CASE WHEN turn <= rest THEN 1 ELSE 0 END) / 100 AS DECIMAL(18, 2)) AS allocated_amount
FROM ranked
