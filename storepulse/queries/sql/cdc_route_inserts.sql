SELECT DISTINCT entry_id, 'topic_' || table_name AS topic, change_ts, len(row_data)::INT AS row_count
FROM change_feed
WHERE db_name = 'shop' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
    AND table_name IN ('order_info', 'order_detail') AND len(row_data) > 0
