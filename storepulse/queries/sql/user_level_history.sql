-- uses: shop_changes
WITH states AS (
    SELECT id, entry_id, row_no, change_ts, event_type <> 'DELETE' AS present,
        IF(event_type = 'DELETE', NULL, image['user_level']) AS user_level
    FROM shop_changes
    WHERE table_name = 'user_info'
    UNION ALL
    SELECT id, NULL, NULL, NULL, true, user_level FROM user_info
), turns AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY id ORDER BY entry_id NULLS FIRST, row_no)
    QUALIFY present IS DISTINCT FROM lag(present) OVER history
        OR user_level IS DISTINCT FROM lag(user_level) OVER history
)
SELECT id AS user_id, sum(present::INT) OVER history::INT AS version_no, user_level, change_ts AS valid_from,
    lead(change_ts) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY id ORDER BY entry_id NULLS FIRST, row_no)
QUALIFY present
