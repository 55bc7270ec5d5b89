-- marketing roi
-- Rounding half away from zero is written as integer division on cents.
WITH g AS (
    SELECT channel, SUM(budget) AS b, SUM(attributed_reven) AS r FROM campaigns GROUP BY channel
)
SELECT channel,
       CAST(b AS DOUBLE) AS total_budget,
       CAST(r AS DOUBLE) AS total_attributed_revenue,
       CAST(sign(100 * CAST((r) * 100 AS HUGEINT)) * sign(CAST((b) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((r) * 100 AS HUGEINT)) + abs(CAST((b) * 100 AS HUGEINT))) // (2 * abs(NULLIF(CAST((b) * 100 AS HUGEINT), 0)))) AS DOUBLE) / 100 AS marketing_roi
FROM g
ORDER BY marketing_roi DESC NULLS LAST, channel NULLS FIRST
