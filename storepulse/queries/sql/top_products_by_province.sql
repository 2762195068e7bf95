-- uses: sales
SELECT province_id, row_number() OVER (PARTITION BY province_id ORDER BY units DESC, amount DESC,
    sku_id)::INT AS product_rank,
    province_name, sku_id, sku_name, units, amount
FROM (
    SELECT province_id, sku_id, coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS amount
    FROM sales
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
JOIN provinces USING (province_id)
LEFT JOIN sku_info USING (sku_id)
QUALIFY product_rank <= 10
