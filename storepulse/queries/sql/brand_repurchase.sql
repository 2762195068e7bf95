-- uses: sales
SELECT order_month, sku_category1_id, sku_tm_id, count(*) AS buyers, count(*) FILTER (placed >= 2) AS repeat_buyers,
    count(*) FILTER (placed >= 3) AS loyal_buyers, count(*) FILTER (placed >= 2) / count(*) AS repeat_rate
FROM (
    SELECT dt[:7] AS order_month, sku_category1_id, sku_tm_id, user_id, count(DISTINCT order_id) AS placed
    FROM sales
    JOIN sku_info USING (sku_id)
    WHERE sku_category1_id IS NOT NULL AND sku_tm_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
