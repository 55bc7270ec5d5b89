-- order line detail
-- Rounding half away from zero is written as integer division on cents.
SELECT oi.item_id, oi.order_id, o.customer_id, CAST(CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(o.order_date) = 10 THEN try_strptime(o.order_date, '%Y-%m-%d') ELSE try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS order_date,
           o.order_year, o.order_month, c.region, o.device, o.channel AS sales_channel,
           p.category, oi.line_total, p.margin_pct, o.is_returned
    FROM order_items oi
    JOIN products p ON oi.product_id = p.product_id
    JOIN store_orders o ON oi.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
ORDER BY order_date NULLS FIRST, item_id
