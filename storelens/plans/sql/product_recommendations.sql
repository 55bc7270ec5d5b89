-- Ten products that a customer hasn't bought, from purchases before October 2024: of the twenty
-- with the most buyers, those most bought by customers with the same favourite category.
WITH d AS (SELECT DISTINCT * FROM store_orders),
    lt AS (SELECT * FROM d QUALIFY ingested_at = MAX(ingested_at) OVER (PARTITION BY order_id)),
    snap AS (SELECT * FROM lt QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1),
    o AS (
        SELECT order_id, customer_id,
               CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS t
        FROM snap WHERE customer_id IS NOT NULL),
    b AS (
        SELECT DISTINCT customer_id, product_id, coalesce(lower(trim(category, ' ')), '') AS category
        FROM order_items JOIN o USING (order_id) JOIN products USING (product_id)
        WHERE t < TIMESTAMP '2024-10-01'),
    f AS (
        SELECT customer_id, category AS favourite FROM b GROUP BY customer_id, category
        QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, category) = 1),
    p AS (SELECT product_id, COUNT(*) AS buyers FROM b GROUP BY product_id),
    s AS (SELECT favourite, product_id, COUNT(*) AS alike FROM b JOIN f USING (customer_id) GROUP BY favourite, product_id),
    open AS (
        SELECT f.customer_id, f.favourite, p.product_id, p.buyers
        FROM f CROSS JOIN p
        ANTI JOIN b ON b.customer_id = f.customer_id AND b.product_id = p.product_id
        QUALIFY ROW_NUMBER() OVER (PARTITION BY f.customer_id ORDER BY p.buyers DESC, p.product_id) <= 20)
SELECT customer_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, product_id
FROM open LEFT JOIN s USING (favourite, product_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY buyers + 4 * coalesce(alike, 0) DESC, product_id)
QUALIFY ROW_NUMBER() OVER w <= 10
ORDER BY customer_id, rank
