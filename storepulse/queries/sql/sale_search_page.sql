-- uses: search_matches
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY create_time, order_detail_id) AS row_no,
    order_detail_id, create_time, user_id, sku_id, sku_name
FROM search_matches
WHERE start_page >= 1 AND page_size >= 1
QUALIFY row_no > (start_page::BIGINT - 1) * page_size AND row_no <= start_page::BIGINT * page_size
