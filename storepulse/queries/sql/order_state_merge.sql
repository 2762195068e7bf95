-- uses: shop_changes
SELECT * EXCLUDE (row_no, event_type)
FROM (
    SELECT id, image['user_id'] AS user_id, image['order_status'] AS order_status,
        image['total_amount'] AS total_amount,
        image['operate_time'] AS operate_time, image['tracking_no'] AS tracking_no, entry_id AS last_entry_id, row_no,
        event_type
    FROM shop_changes
    WHERE table_name = 'order_info'
    UNION ALL
    SELECT id, user_id, order_status, total_amount, operate_time, tracking_no, NULL, NULL, 'INSERT' FROM order_info
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_entry_id DESC NULLS LAST, row_no DESC) = 1
    AND event_type <> 'DELETE'
