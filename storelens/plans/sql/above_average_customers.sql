-- above average customers
-- Rounding half away from zero is written as integer division on cents.
WITH t AS (
    SELECT customer_id, SUM(net_amount) AS s FROM store_orders GROUP BY customer_id
), st AS (
    SELECT SUM(s) AS tot, COUNT(s) AS k FROM t
)
SELECT COUNT(CASE WHEN t.s * st.k > st.tot THEN 1 END) AS above_average_customers,
       CAST(sign(CAST((MAX(st.tot)) * 100 AS HUGEINT)) * sign(MAX(st.k)) * ((2 * abs(CAST((MAX(st.tot)) * 100 AS HUGEINT)) + abs(MAX(st.k))) // (2 * abs(NULLIF(MAX(st.k), 0)))) AS DOUBLE) / 100 AS average_customer_spend,
       CAST(SUM(CASE WHEN t.s * st.k > st.tot THEN t.s END) AS DOUBLE) AS above_average_revenue,
       CAST(sign(10000 * CAST((SUM(CASE WHEN t.s * st.k > st.tot THEN t.s END)) * 100 AS HUGEINT)) * sign(CAST((MAX(st.tot)) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((SUM(CASE WHEN t.s * st.k > st.tot THEN t.s END)) * 100 AS HUGEINT)) + abs(CAST((MAX(st.tot)) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((MAX(st.tot)) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS revenue_share_pct
FROM t CROSS JOIN st
