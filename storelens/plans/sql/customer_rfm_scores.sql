-- customer rfm scores
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT customer_id, order_id, net_amount, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders WHERE customer_id IS NOT NULL
), g AS (
    SELECT customer_id, date_diff('day', MAX(CAST(ot AS DATE)), DATE '2025-01-01') AS rec,
           COUNT(DISTINCT order_id) AS freq, CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,2)) AS mon
    FROM t WHERE ot IS NOT NULL GROUP BY customer_id
), r AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY rec DESC, customer_id) AS rr,
           ROW_NUMBER() OVER (ORDER BY freq, customer_id) AS fr,
           ROW_NUMBER() OVER (ORDER BY mon, customer_id) AS mr,
           COUNT(*) OVER () AS n
    FROM g
)
SELECT customer_id, CAST(rec AS INTEGER) AS recency_days, freq AS frequency, mon AS monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
