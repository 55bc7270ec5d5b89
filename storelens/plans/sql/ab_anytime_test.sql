-- Always-valid p-value of the difference in mean order value, per day.
WITH kept AS (
    SELECT ab_variant, net_amount, CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS DATE) AS day
    FROM store_orders WHERE ab_variant IN ('A', 'B') AND net_amount IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM kept WHERE day >= DATE '2024-06-01'
), so_far AS (
    -- All values up to each day, added up anew for each.
    SELECT days.day, COUNT(*) FILTER (ab_variant = 'A') AS n_control, COUNT(*) FILTER (ab_variant = 'B') AS n_treatment,
           AVG(CAST(net_amount AS DOUBLE)) FILTER (ab_variant = 'B') - AVG(CAST(net_amount AS DOUBLE)) FILTER (ab_variant = 'A') AS difference,
           VAR_SAMP(CAST(net_amount AS DOUBLE)) FILTER (ab_variant = 'A') / n_control
           + VAR_SAMP(CAST(net_amount AS DOUBLE)) FILTER (ab_variant = 'B') / n_treatment AS v
    FROM days JOIN kept ON kept.day <= days.day AND kept.day >= DATE '2024-06-01' GROUP BY days.day
), evidence AS (
    SELECT *, CASE WHEN v > 0 THEN sqrt(v / (v + 100)) * exp(100 * difference * difference / (2 * v * (v + 100))) ELSE 1 END AS l
    FROM so_far WHERE n_control >= 100 AND n_treatment >= 100
)
SELECT day, n_control, n_treatment, difference, least(1.0, MIN(1 / l) OVER (ORDER BY day)) AS p_value FROM evidence ORDER BY day
