-- uses: holdings
WITH RECURSIVE frequent AS (
    SELECT order_id, [sku_id] AS sku_ids FROM holdings
    UNION ALL
    SELECT order_id, list_append(f.sku_ids, sku_id)
    FROM frequent f
    JOIN holdings USING (order_id)
    WHERE sku_id > f.sku_ids[-1] AND len(f.sku_ids) < 5
    QUALIFY count(*) OVER (PARTITION BY f.sku_ids, sku_id) >= 3
)
SELECT sku_ids, len(sku_ids)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT order_id) FROM holdings) AS support
FROM frequent
WHERE len(sku_ids) >= 2
GROUP BY sku_ids
