-- variant assignment audit
-- Rounding half away from zero is written as integer division on cents.
WITH r AS (
    SELECT customer_id, order_id, ab_variant FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders)
    WHERE ot >= TIMESTAMP '2024-06-01' AND customer_id IS NOT NULL AND ab_variant IS NOT NULL
)
SELECT customer_id, list_sort(list(DISTINCT ab_variant)) AS variants, COUNT(DISTINCT order_id) AS orders
FROM r GROUP BY customer_id
HAVING COUNT(DISTINCT ab_variant) >= 2
ORDER BY customer_id
