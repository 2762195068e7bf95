-- uses: topic_rows, decoded_orders, typed_orders
SELECT create_time[:10] AS create_date, province_id, province_name, count(*) AS order_count,
    count(DISTINCT user_id) AS buyers, coalesce(sum(total), 0) AS amount
FROM typed_orders
LEFT JOIN provinces USING (province_id)
GROUP BY ALL
