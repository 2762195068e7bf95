-- uses: shop_changes
WITH placed AS (
    SELECT id AS order_id, image['user_id'] AS user_id, entry_id, row_no
    FROM shop_changes
    WHERE table_name = 'order_info' AND event_type = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id, row_no) = 1
), states AS (
    SELECT id, entry_id, row_no, event_type <> 'DELETE' AS present, image['user_level'] AS level,
        image['gender'] AS gender
    FROM shop_changes
    WHERE table_name = 'user_info'
    UNION ALL
    SELECT id, NULL, NULL, true, user_level, gender FROM user_info
)
SELECT order_id, user_id, coalesce(present, false) AS user_known, IF(present, level, NULL) AS user_level,
    IF(present, gender, NULL) AS user_gender
FROM placed o
LEFT JOIN states s ON s.id = o.user_id AND (s.entry_id IS NULL OR [s.entry_id, s.row_no] < [o.entry_id, o.row_no])
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.entry_id DESC NULLS LAST, s.row_no DESC) = 1
