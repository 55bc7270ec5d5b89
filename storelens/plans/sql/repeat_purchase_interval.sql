-- repeat purchase interval
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT customer_id, order_id, CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS d FROM store_orders WHERE customer_id IS NOT NULL
), od AS (
    SELECT customer_id, order_id, MIN(d) AS d FROM t WHERE d IS NOT NULL GROUP BY customer_id, order_id
), gp AS (
    SELECT customer_id,
           date_diff('day', LAG(d) OVER (PARTITION BY customer_id ORDER BY d, order_id), d) AS gap
    FROM od
), c AS (
    SELECT customer_id, acquisition_chan FROM (SELECT DISTINCT * FROM customers)
), j AS (
    SELECT c.acquisition_chan AS acquisition_channel, gp.customer_id, gp.gap
    FROM gp JOIN c ON gp.customer_id = c.customer_id
    WHERE gp.gap IS NOT NULL
)
SELECT acquisition_channel, COUNT(DISTINCT customer_id) AS customers_with_repeat, COUNT(*) AS gaps,
       CAST(sign(100 * SUM(gap)) * sign(COUNT(*)) * ((2 * abs(100 * SUM(gap)) + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS mean_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM j GROUP BY acquisition_channel
ORDER BY acquisition_channel NULLS FIRST
