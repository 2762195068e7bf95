-- The orders among the first rows.
-- defines: order_rows
SELECT doc ->> 'id' AS id, doc ->> 'user_id' AS user_id, doc ->> 'province_id' AS province_id,
    doc ->> 'order_status' AS order_status, doc ->> 'create_time' AS create_time,
    doc ->> 'total_amount' AS total_amount, change_ts
FROM first_rows
WHERE table_name = 'order_info'
