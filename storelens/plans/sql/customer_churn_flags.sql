-- customer churn flags
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT customer_id, order_id, CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS d FROM store_orders WHERE customer_id IS NOT NULL
), od AS (
    SELECT customer_id, order_id, MIN(d) AS d FROM t WHERE d IS NOT NULL GROUP BY customer_id, order_id
), gp AS (
    SELECT customer_id, d,
           LAG(d) OVER (PARTITION BY customer_id ORDER BY d, order_id) AS prev_d
    FROM od
), pc AS (
    SELECT customer_id, COUNT(*) AS n, MAX(d) AS last_d,
           SUM(date_diff('day', prev_d, d)) AS gap_sum, COUNT(prev_d) AS gaps
    FROM gp GROUP BY customer_id
), f AS (
    SELECT customer_id, n, date_diff('day', last_d, DATE '2025-01-01') AS since,
           n >= 2 AND date_diff('day', last_d, DATE '2025-01-01') * gaps > 3 * gap_sum AS at_risk
    FROM pc
), c AS (
    SELECT DISTINCT customer_id, region, acquisition_chan FROM customers
), g AS (
    SELECT c.region, c.acquisition_chan AS acquisition_channel, COUNT(*) AS buyers,
           COUNT(CASE WHEN n >= 2 THEN 1 END) AS rep, COUNT(CASE WHEN at_risk THEN 1 END) AS risk,
           SUM(since) AS ss, COUNT(since) AS sk
    FROM f JOIN c ON f.customer_id = c.customer_id
    GROUP BY c.region, c.acquisition_chan
)
SELECT region, acquisition_channel, buyers AS customers, rep AS repeat_customers, risk AS at_risk_customers,
       CAST(sign(10000 * risk) * sign(rep) * ((2 * abs(10000 * risk) + abs(rep)) // (2 * abs(NULLIF(rep, 0)))) AS DOUBLE) / 100 AS at_risk_pct,
       CAST(sign(100 * ss) * sign(sk) * ((2 * abs(100 * ss) + abs(sk)) // (2 * abs(NULLIF(sk, 0)))) AS DOUBLE) / 100 AS mean_days_since_last_order
FROM g
ORDER BY region NULLS FIRST, acquisition_channel NULLS FIRST
