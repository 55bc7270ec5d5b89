-- Monthly figures as known at each month's end: the order table is rebuilt for every month.
WITH months AS (
        SELECT DISTINCT date_trunc('month', t) AS k FROM (
            SELECT ingested_at AS t FROM store_orders UNION ALL SELECT changed_at FROM order_changes)),
    d AS (SELECT DISTINCT k, o.* FROM store_orders o JOIN months ON date_trunc('month', ingested_at) <= k),
    lt AS (SELECT * FROM d QUALIFY ingested_at = MAX(ingested_at) OVER (PARTITION BY k, order_id)),
    snap AS (SELECT * FROM lt QUALIFY COUNT(*) OVER (PARTITION BY k, order_id) = 1),
    ch AS (
        SELECT k, order_id,
               arg_max(is_returned, (changed_at, change_id)) FILTER (is_returned IS NOT NULL) AS ret,
               arg_max(net_amount, (changed_at, change_id)) FILTER (net_amount IS NOT NULL) AS amt
        FROM order_changes JOIN months ON date_trunc('month', changed_at) <= k GROUP BY k, order_id),
    cur AS (
        SELECT snap.k, strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d') ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END END, '%Y-%m') AS ym,
               COALESCE(amt, net_amount) AS amount, COALESCE(ret, is_returned) AS returned
        FROM snap LEFT JOIN ch ON snap.k = ch.k AND snap.order_id = ch.order_id),
    agg AS (
        SELECT ym, k, COUNT(*) AS n, COALESCE(SUM(amount), 0) AS revenue, COUNT(*) FILTER (returned = 1) AS ret
        FROM cur GROUP BY ym, k),
    grid AS (
        SELECT y.ym, m.k, COALESCE(n, 0) AS n, COALESCE(revenue, 0) AS revenue, COALESCE(ret, 0) AS ret
        FROM (SELECT DISTINCT ym FROM agg) y CROSS JOIN months m
        LEFT JOIN agg ON agg.ym IS NOT DISTINCT FROM y.ym AND agg.k = m.k)
SELECT ym AS year_month, strftime(k, '%Y-%m') AS known_month, n AS total_orders, revenue AS total_net_revenue,
       ret AS returned_orders
FROM grid
WINDOW w AS (PARTITION BY ym ORDER BY k)
QUALIFY (n, revenue, ret) <> (LAG(n, 1, 0) OVER w, LAG(revenue, 1, 0) OVER w, LAG(ret, 1, 0) OVER w)
ORDER BY ym NULLS FIRST, k
