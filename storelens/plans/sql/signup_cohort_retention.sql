-- signup cohort retention
-- Rounding half away from zero is written as integer division on cents.
WITH c AS (
    SELECT DISTINCT customer_id, signup_date FROM customers WHERE signup_date IS NOT NULL
), sz AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(DISTINCT customer_id) AS cohort_size
    FROM c GROUP BY cohort_month
), o AS (
    SELECT customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot FROM store_orders
), m AS (
    SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month, c.customer_id,
           CAST((year(o.ot) * 12 + month(o.ot)) - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER)
               AS months_since_signup
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.ot IS NOT NULL
), g AS (
    SELECT cohort_month, months_since_signup, COUNT(DISTINCT customer_id) AS act
    FROM m WHERE months_since_signup >= 0
    GROUP BY cohort_month, months_since_signup
)
SELECT g.cohort_month, g.months_since_signup, sz.cohort_size, g.act AS active_customers,
       CAST(sign(10000 * g.act) * sign(sz.cohort_size) * ((2 * abs(10000 * g.act) + abs(sz.cohort_size)) // (2 * abs(NULLIF(sz.cohort_size, 0)))) AS DOUBLE) / 100 AS active_pct
FROM g JOIN sz ON g.cohort_month = sz.cohort_month
ORDER BY g.cohort_month, g.months_since_signup
