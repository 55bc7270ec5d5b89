-- late arrival profile
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END AS ot, ingested_at FROM store_orders
), l AS (
    SELECT strftime(ot, '%Y-%m') AS ym, date_diff('microsecond', ot, ingested_at) AS lag_us
    FROM t WHERE ot IS NOT NULL
)
SELECT ym AS year_month, COUNT(*) AS rows,
       COUNT(CASE WHEN lag_us <= 86400000000 THEN 1 END) AS within_1_day,
       COUNT(CASE WHEN lag_us > 86400000000 AND lag_us <= 30 * 86400000000 THEN 1 END) AS within_30_days,
       COUNT(CASE WHEN lag_us > 30 * 86400000000 THEN 1 END) AS over_30_days,
       CAST(sign(100 * CAST(MAX(lag_us) AS HUGEINT)) * sign(86400000000) * ((2 * abs(100 * CAST(MAX(lag_us) AS HUGEINT)) + abs(86400000000)) // (2 * abs(NULLIF(86400000000, 0)))) AS DOUBLE) / 100 AS max_lag_days
FROM l GROUP BY ym
ORDER BY year_month
