-- The first usable message of each order and line.
-- defines: first_rows
-- uses: checked_messages
SELECT topic[7:] AS table_name, doc, broker_ts AS change_ts
FROM checked_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, doc ->> 'id' ORDER BY message_id) = 1
