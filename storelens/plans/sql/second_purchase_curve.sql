-- Kaplan-Meier curve of the time from the first to the second order.
WITH latest AS (
    SELECT *, RANK() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS place FROM (SELECT DISTINCT * FROM store_orders)
), current_orders AS (
    SELECT * FROM latest WHERE place = 1 QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
), dated AS (
    SELECT customer_id, order_id, CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS day
    FROM current_orders WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT customer_id, day, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day, order_id) AS number
    FROM dated WHERE day <= DATE '2024-12-31'
), times AS (
    SELECT customer_id, COALESCE(MAX(day) FILTER (number = 2), DATE '2024-12-31') - MIN(day) AS days, MAX(number) = 2 AS again
    FROM numbered WHERE number <= 2 GROUP BY customer_id
), counted AS (
    SELECT acquisition_chan AS acquisition_channel, days, COUNT(*) AS n, COUNT(*) FILTER (again) AS bought_again
    FROM (SELECT DISTINCT customer_id, acquisition_chan FROM customers) JOIN times USING (customer_id)
    GROUP BY ALL
), risk AS (
    SELECT *, SUM(n) OVER (PARTITION BY acquisition_channel ORDER BY days DESC) AS at_risk FROM counted
), steps AS (
    SELECT *, PRODUCT((at_risk - bought_again) / at_risk) OVER w AS stay,
           SUM(bought_again / NULLIF(at_risk * (at_risk - bought_again), 0)) OVER w AS spread
    FROM risk WHERE bought_again > 0 WINDOW w AS (PARTITION BY acquisition_channel ORDER BY days)
)
SELECT acquisition_channel, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, bought_again, 100 * (1 - stay) AS bought_again_pct,
       CASE WHEN stay > 0 THEN 100 * stay * sqrt(spread) END AS standard_error
FROM steps ORDER BY acquisition_channel NULLS FIRST, days
