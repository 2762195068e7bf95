-- uses: search_matches
SELECT search_id, order_detail_id, create_time, user_id, sku_id, sku_name FROM search_matches
