-- duplicate row audit
-- Rounding half away from zero is written as integer division on cents.
SELECT * FROM (
    SELECT 'campaigns' AS table_name,
           (SELECT COUNT(*) FROM campaigns) AS rows,
           (SELECT COUNT(DISTINCT campaign_id) FROM campaigns) AS distinct_keys,
           (SELECT COUNT(*) FROM campaigns) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM campaigns)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT campaign_id FROM (SELECT DISTINCT * FROM campaigns)
                                  WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING COUNT(*) >= 2)) AS conflicting_keys
    UNION ALL
    SELECT 'customers' AS table_name,
           (SELECT COUNT(*) FROM customers) AS rows,
           (SELECT COUNT(DISTINCT customer_id) FROM customers) AS distinct_keys,
           (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers)
                                  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2)) AS conflicting_keys
    UNION ALL
    SELECT 'order_changes' AS table_name,
           (SELECT COUNT(*) FROM order_changes) AS rows,
           (SELECT COUNT(DISTINCT change_id) FROM order_changes) AS distinct_keys,
           (SELECT COUNT(*) FROM order_changes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_changes)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT change_id FROM (SELECT DISTINCT * FROM order_changes)
                                  WHERE change_id IS NOT NULL GROUP BY change_id HAVING COUNT(*) >= 2)) AS conflicting_keys
    UNION ALL
    SELECT 'order_items' AS table_name,
           (SELECT COUNT(*) FROM order_items) AS rows,
           (SELECT COUNT(DISTINCT item_id) FROM order_items) AS distinct_keys,
           (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT item_id FROM (SELECT DISTINCT * FROM order_items)
                                  WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) >= 2)) AS conflicting_keys
    UNION ALL
    SELECT 'products' AS table_name,
           (SELECT COUNT(*) FROM products) AS rows,
           (SELECT COUNT(DISTINCT product_id) FROM products) AS distinct_keys,
           (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products)
                                  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2)) AS conflicting_keys
    UNION ALL
    SELECT 'store_orders' AS table_name,
           (SELECT COUNT(*) FROM store_orders) AS rows,
           (SELECT COUNT(DISTINCT order_id) FROM store_orders) AS distinct_keys,
           (SELECT COUNT(*) FROM store_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_orders)) AS exact_repeats,
           (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM store_orders)
                                  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2)) AS conflicting_keys
)
ORDER BY table_name
