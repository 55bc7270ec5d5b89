-- category pair co purchase
-- Rounding half away from zero is written as integer division on cents.
WITH oc AS (
    SELECT DISTINCT oi.order_id, p.category
    FROM order_items oi JOIN products p ON oi.product_id = p.product_id
    WHERE p.category IS NOT NULL
), n AS (
    SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS n FROM oc
), c AS (
    SELECT category, COUNT(*) AS cnt FROM oc GROUP BY category
), pr AS (
    SELECT a.category AS x, b.category AS y, COUNT(*) AS t
    FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY a.category, b.category
)
SELECT pr.x AS category_x, pr.y AS category_y, pr.t AS orders_together,
       pr.t / n.n AS support, pr.t / cx.cnt AS confidence_x_to_y,
       (pr.t / n.n) / ((cx.cnt / n.n) * (cy.cnt / n.n)) AS lift
FROM pr JOIN c cx ON cx.category = pr.x JOIN c cy ON cy.category = pr.y CROSS JOIN n
WHERE pr.t >= 20
ORDER BY category_x, category_y
