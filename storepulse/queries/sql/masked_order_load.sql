-- uses: stored_orders, typed_orders
SELECT id, user_id, province_id, order_status, left(consignee, 1) || '**' AS consignee,
    regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\1****\2', 'g') AS consignee_tel,
    total::VARCHAR::DOUBLE AS total_amount, create_time[:10] AS create_date, create_time[12:13] AS create_hour
FROM typed_orders
WHERE created IS NOT NULL
