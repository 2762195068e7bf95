-- The first inserted image of each row.
-- defines: first_rows
-- uses: shop_changes
SELECT table_name, to_json(image) AS doc, change_ts
FROM shop_changes
WHERE event_type = 'INSERT'
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY entry_id, row_no) = 1
