-- One label for all spellings of a value that differ in case and outer spaces.
WITH f AS (
        SELECT 'customers.region' AS field, 'region' AS pool, region AS raw_value FROM customers
        UNION ALL SELECT 'customers.acquisition_chan', 'acquisition', acquisition_chan FROM customers
        UNION ALL SELECT 'store_orders.device', 'device', device FROM store_orders
        UNION ALL SELECT 'store_orders.channel', 'channel', channel FROM store_orders
        UNION ALL SELECT 'products.category', 'category', category FROM products
        UNION ALL SELECT 'campaigns.channel', 'acquisition', channel FROM campaigns),
    s AS (
        SELECT pool, trim(raw_value, ' ') AS spelling, COUNT(*) AS n
        FROM f WHERE raw_value IS NOT NULL GROUP BY ALL),
    best AS (
        SELECT pool, lower(spelling) AS folded, spelling AS label FROM s
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pool, lower(spelling) ORDER BY n DESC, spelling) = 1)
SELECT field, raw_value, NULLIF(label, '') AS label, COUNT(*) AS row_count
FROM f JOIN best ON f.pool = best.pool AND lower(trim(raw_value, ' ')) = folded
GROUP BY field, raw_value, label
ORDER BY field, raw_value
