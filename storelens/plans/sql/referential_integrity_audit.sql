-- referential integrity audit
-- Rounding half away from zero is written as integer division on cents.
SELECT * FROM (
    SELECT 'order_changes.order_id' AS relation, COUNT(*) AS rows,
           COUNT(CASE WHEN order_id IS NULL THEN 1 END) AS null_refs,
           COUNT(CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL) THEN 1 END) AS orphan_refs,
           COUNT(DISTINCT CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL) THEN order_id END) AS orphan_keys
    FROM order_changes
    UNION ALL
    SELECT 'order_items.order_id' AS relation, COUNT(*) AS rows,
           COUNT(CASE WHEN order_id IS NULL THEN 1 END) AS null_refs,
           COUNT(CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL) THEN 1 END) AS orphan_refs,
           COUNT(DISTINCT CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL) THEN order_id END) AS orphan_keys
    FROM order_items
    UNION ALL
    SELECT 'order_items.product_id' AS relation, COUNT(*) AS rows,
           COUNT(CASE WHEN product_id IS NULL THEN 1 END) AS null_refs,
           COUNT(CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 1 END) AS orphan_refs,
           COUNT(DISTINCT CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN product_id END) AS orphan_keys
    FROM order_items
    UNION ALL
    SELECT 'store_orders.customer_id' AS relation, COUNT(*) AS rows,
           COUNT(CASE WHEN customer_id IS NULL THEN 1 END) AS null_refs,
           COUNT(CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 1 END) AS orphan_refs,
           COUNT(DISTINCT CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN customer_id END) AS orphan_keys
    FROM store_orders
)
ORDER BY relation
