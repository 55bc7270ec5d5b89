-- channel acquisition payback
-- Rounding half away from zero is written as integer division on cents.
WITH sp AS (
    SELECT customer_id, SUM(net_amount) AS spend FROM store_orders GROUP BY customer_id
), co AS (
    SELECT DISTINCT customer_id, acquisition_chan AS channel, year(signup_date) AS yr FROM customers
), a AS (
    SELECT co.channel, co.yr, COUNT(DISTINCT co.customer_id) AS nc,
           CAST(COALESCE(SUM(sp.spend), 0) * 100 AS HUGEINT) AS cs
    FROM co LEFT JOIN sp ON co.customer_id = sp.customer_id
    GROUP BY co.channel, co.yr
), b AS (
    SELECT channel, year(start_date) AS yr, COUNT(*) AS nk, CAST(SUM(budget) * 100 AS HUGEINT) AS bu
    FROM (SELECT DISTINCT ON (campaign_id) * FROM campaigns)
    GROUP BY channel, year(start_date)
), j AS (
    SELECT COALESCE(a.channel, b.channel) AS channel, COALESCE(a.yr, b.yr) AS yr,
           COALESCE(b.nk, 0) AS nk, b.bu, COALESCE(a.nc, 0) AS nc, a.cs, a.nc AS anc
    FROM a FULL JOIN b ON a.channel = b.channel AND a.yr = b.yr
)
SELECT channel, yr AS year, CAST(nk AS BIGINT) AS campaigns, CAST(bu AS DOUBLE) / 100 AS total_budget,
       CAST(nc AS BIGINT) AS new_customers, CAST(cs AS DOUBLE) / 100 AS cohort_spend,
       CAST(sign(bu) * sign(anc) * ((2 * abs(bu) + abs(anc)) // (2 * abs(NULLIF(anc, 0)))) AS DOUBLE) / 100 AS cost_per_new_customer,
       CAST(sign(cs) * sign(anc) * ((2 * abs(cs) + abs(anc)) // (2 * abs(NULLIF(anc, 0)))) AS DOUBLE) / 100 AS average_customer_spend,
       CAST(sign(100 * cs) * sign(bu) * ((2 * abs(100 * cs) + abs(bu)) // (2 * abs(NULLIF(bu, 0)))) AS DOUBLE) / 100 AS payback_ratio
FROM j
ORDER BY channel NULLS FIRST, year NULLS FIRST, new_customers NULLS FIRST, total_budget NULLS FIRST
