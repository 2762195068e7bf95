-- uses: checked_messages
SELECT message_id, doc ->> 'id' AS id, doc ->> 'order_id' AS order_id, doc ->> 'sku_name' AS sku_name,
    doc ->> 'sku_id' AS sku_id, doc ->> 'order_price' AS order_price, doc ->> 'img_url' AS img_url,
    doc ->> 'sku_num' AS sku_num
FROM checked_messages
WHERE topic = 'topic_order_detail' AND reason IS NULL
