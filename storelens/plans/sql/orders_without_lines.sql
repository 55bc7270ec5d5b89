-- orders without lines
-- Rounding half away from zero is written as integer division on cents.
SELECT o.order_id, CAST(SUM(o.net_amount) AS DECIMAL(38,2)) AS net_amount,
       strftime(MIN(CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(o.order_date) = 10 THEN try_strptime(o.order_date, '%Y-%m-%d') ELSE try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END END), '%Y-%m') AS year_month
FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
GROUP BY o.order_id
ORDER BY o.order_id
