-- Revenue per customer by variant, plain and adjusted for spending before the test.
WITH latest AS (
    SELECT *, RANK() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS place FROM (SELECT DISTINCT * FROM store_orders)
), current_orders AS (
    SELECT * FROM latest WHERE place = 1 QUALIFY COUNT(*) OVER (PARTITION BY order_id) = 1
), dated AS (
    SELECT customer_id, net_amount, ab_variant, CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS day
    FROM current_orders WHERE customer_id IS NOT NULL
), people AS (
    SELECT MIN(ab_variant) FILTER (in_test) AS variant,
           CAST(COALESCE(SUM(net_amount) FILTER (in_test), 0) AS DOUBLE) AS y,
           CAST(COALESCE(SUM(net_amount) FILTER (day < DATE '2024-06-01'), 0) AS DOUBLE) AS x
    FROM (SELECT *, COALESCE(day >= DATE '2024-06-01' AND ab_variant IN ('A', 'B'), FALSE) AS in_test FROM dated WHERE day IS NOT NULL)
    GROUP BY customer_id HAVING COUNT(DISTINCT ab_variant) FILTER (in_test) = 1
), adjusted AS (
    SELECT *, y - COALESCE((SELECT COVAR_SAMP(x, y) / NULLIF(VAR_SAMP(x), 0) FROM people), 0) * (x - (SELECT AVG(x) FROM people)) AS z
    FROM people
), v AS (
    SELECT COUNT(*) FILTER (variant = 'A') AS n_control, COUNT(*) FILTER (variant = 'B') AS n_treatment,
           AVG(y) FILTER (variant = 'B') - AVG(y) FILTER (variant = 'A') AS difference,
           sqrt(VAR_SAMP(y) FILTER (variant = 'A') / n_control + VAR_SAMP(y) FILTER (variant = 'B') / n_treatment) AS standard_error,
           AVG(z) FILTER (variant = 'B') - AVG(z) FILTER (variant = 'A') AS adjusted_difference,
           sqrt(VAR_SAMP(z) FILTER (variant = 'A') / n_control + VAR_SAMP(z) FILTER (variant = 'B') / n_treatment) AS adjusted_standard_error
    FROM adjusted
)
SELECT n_control, n_treatment, CASE WHEN least(n_control, n_treatment) > 1 THEN difference END AS difference,
       CASE WHEN least(n_control, n_treatment) > 1 THEN standard_error END AS standard_error,
       CASE WHEN least(n_control, n_treatment) > 1 THEN adjusted_difference END AS adjusted_difference,
       CASE WHEN least(n_control, n_treatment) > 1 THEN adjusted_standard_error END AS adjusted_standard_error
FROM v
