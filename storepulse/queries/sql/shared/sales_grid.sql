-- Each buyer's daily purchases per product, with the product's catalogue entry.
-- uses: sales
SELECT dt, user_id, sku_id, user_gender, user_age, user_level, max(price) AS order_price, p.sku_name, sku_tm_id,
    sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name, sku_category3_name,
    spu_id, coalesce(sum(units), 0)::BIGINT AS sku_num, count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0) AS order_amount
FROM sales
LEFT JOIN sku_info p USING (sku_id)
WHERE sku_id IS NOT NULL
GROUP BY ALL
