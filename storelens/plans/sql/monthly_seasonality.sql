-- monthly seasonality
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym, SUM(net_amount) AS rev, COUNT(DISTINCT order_id) AS n
    FROM store_orders
    GROUP BY ym
), y AS (
    SELECT *, CAST(substr(ym, 1, 4) AS INTEGER) AS oy FROM g WHERE ym IS NOT NULL
), w AS (
    SELECT *, SUM(rev) OVER (PARTITION BY oy) AS yr,
           RANK() OVER (PARTITION BY oy ORDER BY rev DESC NULLS LAST) AS rk
    FROM y
)
SELECT ym AS year_month, oy AS order_year, CAST(rev AS DOUBLE) AS total_net_revenue, n AS total_orders,
       CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 100 AS average_order_value,
       CAST(sign(10000 * CAST((rev) * 100 AS HUGEINT)) * sign(CAST((yr) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((rev) * 100 AS HUGEINT)) + abs(CAST((yr) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((yr) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS month_share_of_year_pct,
       CAST(rk AS INTEGER) AS revenue_rank_in_year
FROM w
ORDER BY year_month
